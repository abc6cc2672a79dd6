-- uses: clean_lines
SELECT
    issue_category,
    any_value(note_count) AS note_count,
    count(*) AS line_count,
    count(DISTINCT stock_code) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity
FROM (SELECT issue_category, count(*) AS note_count FROM classify_issues GROUP BY ALL)
JOIN clean_lines USING (issue_category)
GROUP BY issue_category
