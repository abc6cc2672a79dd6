-- uses: rfm_segments, product_catalog, profile_report
WITH sheets(bundle, label, headers) AS (
    VALUES
        ('Support', 'Customers', [
            'Customer ID', 'DaysSinceLastPurchase(R)', 'Recency', 'NumberOfOrders(F)', 'Frequency', 'TotalSpent(M)',
            'Monetary', 'RFMScore', 'Segment'
        ]),
        ('Support', 'Products', ['StockCode', 'Description']),
        ('Descriptive', 'Description', ['Statistic', 'Quantity', 'Price', 'Customer ID']),
        ('Descriptive', 'Sample', [
            'Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'
        ])
), statistics AS (
    SELECT
        column_name,
        unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
        unnest([non_null::DOUBLE, mean, std, min_value, p25, p50, p75, max_value]) AS value
    FROM profile_report
), records(label, amounts) AS (
    SELECT 'Customers', [
        customer_id::DOUBLE, days_since_last_purchase, recency, number_of_orders, frequency, total_spent, monetary,
        length(rfm_score), length(segment)
    ]
    FROM rfm_segments
    UNION ALL
    SELECT 'Products', [nullif(length(stock_code), 0), nullif(length(description), 0)] FROM product_catalog
    UNION ALL
    SELECT 'Description', [
        length(statistic),
        max(value) FILTER (column_name = 'quantity'),
        max(value) FILTER (column_name = 'price'),
        max(value) FILTER (column_name = 'customer_id')
    ]
    FROM statistics
    GROUP BY statistic
    UNION ALL
    SELECT 'Sample', [] FROM (FROM invoice_lines LIMIT 200)
)
SELECT
    bundle,
    label,
    header,
    column_no::INTEGER AS column_no,
    count(amounts) AS row_count,
    CASE WHEN label <> 'Sample' THEN count(amounts[column_no]) END AS filled,
    CASE WHEN label <> 'Sample' THEN coalesce(sum(amounts[column_no]), 0) END AS control_total
FROM (SELECT bundle, label, unnest(headers) AS header, generate_subscripts(headers, 1) AS column_no FROM sheets)
LEFT JOIN records USING (label)
GROUP BY bundle, label, header, column_no
