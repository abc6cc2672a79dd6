-- uses: normalize_text
SELECT
    stock_code,
    description,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
    count(*) AS line_count,
    count(*) FILTER (contains(invoice, 'C')) AS cancelled_lines
FROM normalize_text
WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
