-- uses: normalize_text
WITH visits AS (
    SELECT DISTINCT country, customer_id, invoice_ts::DATE AS day
    FROM normalize_text
    WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND NOT coalesce(contains(invoice, 'C'), false)
), calendar AS (
    SELECT country, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM visits))::DATE AS as_of_date
    FROM (SELECT DISTINCT country FROM visits)
)
SELECT
    c.country,
    as_of_date,
    count(DISTINCT customer_id) FILTER (as_of_date - day <= 30) AS customers_30d,
    count(DISTINCT customer_id) FILTER (as_of_date - day <= 90) AS customers_90d,
    count(DISTINCT customer_id) AS customers_360d
FROM calendar c
LEFT JOIN visits v ON v.country IS NOT DISTINCT FROM c.country AND day BETWEEN as_of_date - 360 AND as_of_date
GROUP BY ALL
