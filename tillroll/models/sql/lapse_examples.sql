-- uses: purchases
SELECT
    customer_id,
    (cut_off - max(day) FILTER (day <= cut_off))::INTEGER AS days_since_last_purchase,
    count(DISTINCT day) FILTER (day <= cut_off) AS number_of_orders,
    sum(amount) FILTER (day <= cut_off) AS total_spent,
    max(day) <= cut_off AS lapsed,
    CASE WHEN customer_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split
FROM (SELECT *, max(day) OVER () - 90 AS cut_off FROM purchases)
GROUP BY customer_id, cut_off
HAVING min(day) <= cut_off
