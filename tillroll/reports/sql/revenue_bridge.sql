-- uses: sales
WITH sold AS (
    SELECT country, stock_code, month_start, sum(price::DECIMAL(38, 3) * quantity) AS amount, sum(quantity) AS units
    FROM sales
    WHERE month_start IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        coalesce(now.country, old.country) AS country,
        coalesce(now.month_start, (old.month_start + INTERVAL 1 YEAR)::DATE) AS month_start,
        now.amount,
        old.amount AS old_amount,
        now.units * old.amount::DOUBLE / old.units AS at_old_prices
    FROM sold now
    FULL JOIN sold old
        ON now.country IS NOT DISTINCT FROM old.country
        AND now.stock_code = old.stock_code
        AND now.month_start = old.month_start + INTERVAL 1 YEAR
)
SELECT
    country,
    month_start,
    coalesce(sum(amount), 0) AS revenue,
    coalesce(sum(old_amount), 0) AS year_ago_revenue,
    coalesce(sum(amount) FILTER (old_amount IS NULL), 0) AS new_revenue,
    coalesce(sum(old_amount) FILTER (amount IS NULL), 0) AS dropped_revenue,
    sum(at_old_prices) / sum(old_amount) FILTER (amount IS NOT NULL) AS volume_index,
    sum(amount) FILTER (old_amount IS NOT NULL) / sum(at_old_prices) AS price_index
FROM compared
WHERE month_start BETWEEN (SELECT min(month_start) + INTERVAL 1 YEAR FROM sold) AND (SELECT max(month_start) FROM sold)
GROUP BY country, month_start
