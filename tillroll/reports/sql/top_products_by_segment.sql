-- uses: reporting_lines
WITH sales AS (
    SELECT
        country,
        segment,
        stock_code,
        description,
        coalesce(sum(price::DECIMAL(38, 3) * quantity), 0) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS net_quantity
    FROM reporting_lines
    WHERE NOT cancelled_order AND stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY ALL
)
SELECT country, segment, (row_number() OVER best_first)::INTEGER AS product_rank, * EXCLUDE (country, segment)
FROM sales
WINDOW best_first AS (PARTITION BY country, segment ORDER BY revenue DESC, stock_code, description)
QUALIFY product_rank <= 10
