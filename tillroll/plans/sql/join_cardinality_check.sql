-- uses: rfm_segments, product_catalog
WITH labels AS (
    SELECT regexp_replace(stock_code, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS code
    FROM product_labels
), lookup_keys AS (
    SELECT 'segments' AS join_name, customer_id::VARCHAR AS key_value FROM rfm_segments
    UNION ALL
    SELECT 'catalog', stock_code FROM product_catalog
    UNION ALL
    SELECT 'labels', upper(replace(code, 'ß', 'SS')) FROM labels
), line_keys AS (
    SELECT
        unnest(['segments', 'catalog', 'labels']) AS join_name,
        unnest([customer_id::VARCHAR, stock_code, stock_code]) AS key_value
    FROM clean_lines
)
SELECT join_name, key_value, lookup_rows, count(line_keys.key_value) AS matching_lines
FROM (SELECT *, count(*) AS lookup_rows FROM lookup_keys GROUP BY ALL HAVING lookup_rows > 1)
LEFT JOIN line_keys USING (join_name, key_value)
GROUP BY ALL
