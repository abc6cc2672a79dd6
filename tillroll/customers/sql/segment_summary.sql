-- uses: rfm_segments
SELECT
    segment,
    count(*) AS customers,
    count(*) / (SELECT count(*) FROM rfm_segments) AS customer_share,
    sum(s.total_spent) AS total_spent,
    sum(s.total_spent)::DOUBLE / (SELECT nullif(sum(total_spent), 0)::DOUBLE FROM rfm_segments) AS spend_share,
    median(s.total_spent::DOUBLE) AS median_spent,
    avg(days_since_last_purchase) AS mean_days_idle,
    avg(number_of_orders) AS mean_orders
FROM rfm_segments s
GROUP BY segment
