-- uses: purchases
WITH dated AS (
    SELECT
        customer_id,
        amount,
        date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, day) AS months_since
    FROM purchases
    WHERE day IS NOT NULL
), calendar AS (
    SELECT
        cohort_month,
        count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(day) FROM purchases)))) AS months_since
    FROM dated
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    months_since::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(amount), 0) AS revenue
FROM calendar LEFT JOIN dated USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
