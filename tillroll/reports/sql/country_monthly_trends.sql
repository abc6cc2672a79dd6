-- uses: normalize_text
WITH sales AS (
    SELECT *, date_trunc('month', invoice_ts) AS month
    FROM normalize_text
    WHERE invoice_ts IS NOT NULL AND NOT coalesce(contains(invoice, 'C'), false)
), calendar AS (
    SELECT country, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM sales)) AS month
    FROM (SELECT DISTINCT country FROM sales)
), monthly AS (
    SELECT
        c.country,
        c.month::DATE AS month_start,
        coalesce(sum(price::DECIMAL(38, 3) * quantity), 0) AS revenue,
        count(DISTINCT invoice) AS invoices,
        count(DISTINCT customer_id) AS customers
    FROM calendar c LEFT JOIN sales s ON s.country IS NOT DISTINCT FROM c.country AND s.month = c.month
    GROUP BY ALL
)
SELECT
    *,
    lag(revenue) OVER by_month AS previous_revenue,
    lag(revenue, 12) OVER by_month AS year_ago_revenue,
    sum(revenue) OVER by_month AS running_revenue
FROM monthly
WINDOW by_month AS (PARTITION BY country ORDER BY month_start)
