-- uses: purchases
SELECT
    customer_id,
    ((SELECT max(day) FROM purchases) - max(day))::INTEGER AS days_since_last_purchase,
    count(DISTINCT day) AS number_of_orders,
    sum(amount) AS total_spent
FROM purchases
GROUP BY customer_id
