-- uses: rfm_segments, product_catalog
SELECT
    'Customers' AS label,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS key_count,
    'customer_id,days_since_last_purchase,recency,number_of_orders,frequency,total_spent,monetary,rfm_score,segment'
        AS column_names
FROM rfm_segments
UNION ALL
SELECT 'Products', count(*), count(DISTINCT stock_code), 'stock_code,description' FROM product_catalog
