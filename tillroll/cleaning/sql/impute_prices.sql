-- uses: normalize_text
WITH donors AS (
    SELECT stock_code, invoice_ts AS donor_ts, min(price) AS imputed_price
    FROM normalize_text
    WHERE price > 0 AND invoice_ts IS NOT NULL AND NOT coalesce(contains(invoice, 'C'), false)
    GROUP BY ALL
)
SELECT invoice, n.stock_code, invoice_ts, quantity, imputed_price, donor_ts
FROM (FROM normalize_text WHERE price IS NULL) n
ASOF LEFT JOIN donors d ON n.stock_code = d.stock_code AND invoice_ts >= donor_ts
