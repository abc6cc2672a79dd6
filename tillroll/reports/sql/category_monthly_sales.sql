-- uses: normalize_text
WITH categories AS (
    SELECT
        regexp_replace(stock_code, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            .replace('ß', 'SS').upper() AS code,
        arg_max(category, label_id) AS category
    FROM product_labels
    WHERE product_labels.category IS NOT NULL
    GROUP BY code
)
SELECT
    category,
    date_trunc('month', invoice_ts)::DATE AS month_start,
    count(DISTINCT stock_code) AS products,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
    coalesce(sum(price::DECIMAL(38, 3) * quantity), 0) AS revenue
FROM normalize_text LEFT JOIN categories ON code = stock_code
WHERE NOT coalesce(contains(invoice, 'C'), false)
GROUP BY ALL
