SELECT *, invoice_ts::DATE AS day, coalesce(price::DECIMAL(38, 3) * quantity, 0) AS amount
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT coalesce(contains(invoice, 'C'), false)
