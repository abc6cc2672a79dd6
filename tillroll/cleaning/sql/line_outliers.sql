-- uses: sales
WITH judged AS (
    SELECT
        invoice, stock_code, customer_id, invoice_ts, quantity, price,
        (quantile_disc(quantity, 0.75) OVER product)::DECIMAL(38, 3) AS high_quantity,
        (quantile_disc(price, 0.75) OVER product)::DECIMAL(38, 3) AS high_price,
        (quantile_disc(price, 0.25) OVER product)::DECIMAL(38, 3) AS low_price
    FROM sales
    WINDOW product AS (PARTITION BY stock_code)
)
SELECT * EXCLUDE (high_quantity, high_price, low_price)
FROM (
    SELECT *, 'quantity_high' AS problem, high_quantity AS quartile FROM judged WHERE quantity > 10 * high_quantity
    UNION ALL
    SELECT *, 'price_high', high_price FROM judged WHERE price > 10 * high_price
    UNION ALL
    SELECT *, 'price_low', low_price FROM judged WHERE 10 * price::DECIMAL(38, 3) < low_price
)
