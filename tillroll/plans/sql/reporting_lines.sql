-- uses: clean_lines, rfm_segments
SELECT clean_lines.*, segment FROM clean_lines LEFT JOIN rfm_segments USING (customer_id)
