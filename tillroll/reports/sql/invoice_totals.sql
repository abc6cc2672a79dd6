-- uses: normalize_text
SELECT
    invoice,
    contains(invoice, 'C') AS cancelled_order,
    min(invoice_ts) AS opened_ts,
    CASE WHEN count(DISTINCT n.customer_id) = 1 THEN min(n.customer_id) END AS customer_id,
    CASE WHEN count(DISTINCT n.country) = 1 THEN min(n.country) END AS country,
    count(*) AS line_count,
    count(DISTINCT stock_code) AS product_count,
    coalesce(sum(price::DECIMAL(38, 3) * quantity), 0) AS amount,
    greatest(count(DISTINCT n.customer_id), count(DISTINCT n.country), count(DISTINCT invoice_ts::DATE)) < 2
        AS consistent
FROM normalize_text n
WHERE invoice IS NOT NULL
GROUP BY invoice
