-- uses: measure_values
SELECT
    customer_id,
    measure,
    measure_value,
    CASE
        WHEN measure_value IS NULL THEN 'missing'
        WHEN measure_value <= -1 THEN 'below'
        WHEN measure_value > highest THEN 'above'
    END AS problem
FROM measure_values
JOIN (VALUES ('days_since_last_purchase', 800), ('number_of_orders', 300), ('total_spent', 1000000)) r(measure, highest)
    USING (measure)
WHERE problem IS NOT NULL
