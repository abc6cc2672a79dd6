-- uses: rfm_measures, segment_names
WITH scored AS (
    SELECT
        customer_id,
        days AS days_since_last_purchase,
        CASE WHEN days > 360 THEN 1 WHEN days > 90 THEN 2 WHEN days > 30 THEN 3 WHEN days >= 0 THEN 4 END AS recency,
        orders AS number_of_orders,
        CASE WHEN orders <= 3 THEN 1 WHEN orders <= 8 THEN 2 WHEN orders <= 35 THEN 3 ELSE 4 END AS frequency,
        spent AS total_spent,
        CASE WHEN spent <= 1000 THEN 1 WHEN spent <= 10000 THEN 2 WHEN spent <= 100000 THEN 3 ELSE 4 END AS monetary
    FROM rfm_measures m(customer_id, days, orders, spent)
)
SELECT scored.*, rfm_score, segment
FROM scored LEFT JOIN segment_names USING (recency, frequency, monetary)
