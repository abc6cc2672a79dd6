-- uses: messages
SELECT
    invoice_ts::DATE AS invoice_date,
    country,
    count(*) AS line_count,
    coalesce(sum(price::DECIMAL(38, 3) * quantity) FILTER (NOT coalesce(contains(invoice, 'C'), false)), 0) AS revenue,
    coalesce(sum(price::DECIMAL(38, 3) * quantity) FILTER (contains(invoice, 'C')), 0) AS cancelled_amount
FROM {normalize_text over messages}
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
