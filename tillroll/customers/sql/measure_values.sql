-- uses: rfm_measures
SELECT
    customer_id,
    unnest(['days_since_last_purchase', 'number_of_orders', 'total_spent']) AS measure,
    unnest([days_since_last_purchase, number_of_orders, total_spent])::DECIMAL(38, 3) AS measure_value
FROM rfm_measures
