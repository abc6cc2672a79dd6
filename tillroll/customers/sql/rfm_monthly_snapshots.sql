-- uses: purchases, segment_names
WITH month_ends AS (
    SELECT customer_id, last_day(unnest(generate_series(first_month, last_date, INTERVAL 1 MONTH))) AS as_of_date
    FROM (
        SELECT customer_id, date_trunc('month', min(day)) AS first_month, max(max(day)) OVER () AS last_date
        FROM purchases
        GROUP BY customer_id
    )
), scored AS (
    SELECT
        m.customer_id,
        as_of_date,
        (as_of_date - max(day))::INTEGER AS days,
        count(DISTINCT day) AS orders,
        sum(amount) AS spent,
        CASE WHEN days <= 30 THEN 4 WHEN days <= 90 THEN 3 WHEN days <= 360 THEN 2 ELSE 1 END AS recency,
        CASE WHEN orders <= 3 THEN 1 WHEN orders <= 8 THEN 2 WHEN orders <= 35 THEN 3 ELSE 4 END AS frequency,
        CASE WHEN spent <= 1000 THEN 1 WHEN spent <= 10000 THEN 2 WHEN spent <= 100000 THEN 3 ELSE 4 END AS monetary
    FROM month_ends m JOIN purchases p ON p.customer_id = m.customer_id AND day <= as_of_date
    GROUP BY m.customer_id, as_of_date
)
SELECT
    customer_id,
    as_of_date,
    days AS days_since_last_purchase,
    orders AS number_of_orders,
    spent AS total_spent,
    rfm_score,
    segment
FROM scored JOIN segment_names USING (recency, frequency, monetary)
