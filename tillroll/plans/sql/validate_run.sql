-- uses: reporting_lines
WITH staged AS (
    SELECT 'raw' AS stage, quantity, price FROM invoice_lines
    UNION ALL
    SELECT 'cleaned', quantity, price FROM clean_lines
    UNION ALL
    SELECT
        CASE WHEN cancelled_order THEN 'cancelled' WHEN customer_id IS NULL THEN 'anonymous' ELSE 'modelled' END,
        quantity,
        price
    FROM clean_lines
    UNION ALL
    SELECT 'reporting', quantity, price FROM reporting_lines
)
SELECT
    name AS stage,
    count(staged.stage) AS row_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(price::DECIMAL(38, 3) * quantity), 0) AS amount
FROM unnest(['raw', 'cleaned', 'cancelled', 'anonymous', 'modelled', 'reporting']) stages(name)
LEFT JOIN staged ON staged.stage = name
GROUP BY name
UNION ALL
SELECT 'customers', count(*), NULL, coalesce(sum(total_spent), 0) FROM rfm_segments
