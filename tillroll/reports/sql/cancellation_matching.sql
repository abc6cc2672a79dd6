-- uses: normalize_text
WITH candidates AS (
    SELECT
        customer_id,
        stock_code,
        invoice AS purchase_invoice,
        invoice_ts AS purchase_ts,
        sum(quantity)::BIGINT AS purchased_quantity
    FROM normalize_text
    WHERE NOT contains(invoice, 'C') AND quantity > 0 AND invoice_ts IS NOT NULL
    GROUP BY customer_id, stock_code, invoice, invoice_ts
    QUALIFY row_number() OVER (PARTITION BY customer_id, stock_code, invoice_ts ORDER BY invoice) = 1
)
SELECT
    invoice,
    c.stock_code,
    c.customer_id,
    invoice_ts,
    quantity,
    purchase_invoice,
    purchase_ts,
    purchased_quantity,
    (invoice_ts::DATE - purchase_ts::DATE)::INTEGER AS days_between
FROM (FROM normalize_text WHERE contains(invoice, 'C')) c
ASOF LEFT JOIN candidates p
    ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND invoice_ts >= purchase_ts
