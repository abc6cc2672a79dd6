-- uses: messages, reconcile_descriptions, rfm_segments
SELECT
    message_id,
    invoice,
    n.stock_code,
    CASE WHEN line_count IS NULL THEN n.description ELSE final_description END AS description,
    orig_description,
    issue_category,
    line_count IS NULL AS new_pair,
    n.customer_id,
    segment
FROM {normalize_text over messages} n
LEFT JOIN reconcile_descriptions m
    ON n.stock_code IS NOT DISTINCT FROM m.stock_code AND n.description IS NOT DISTINCT FROM m.description
LEFT JOIN rfm_segments s ON s.customer_id = n.customer_id
