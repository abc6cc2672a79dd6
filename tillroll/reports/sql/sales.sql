-- uses: normalize_text
SELECT *, date_trunc('month', invoice_ts)::DATE AS month_start
FROM normalize_text
WHERE stock_code IS NOT NULL AND quantity > 0 AND price > 0 AND NOT coalesce(contains(invoice, 'C'), false)
