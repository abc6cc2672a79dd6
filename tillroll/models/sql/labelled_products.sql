-- uses: product_catalog
WITH newest AS (
    SELECT
        regexp_replace(stock_code, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            .replace('ß', 'SS').upper() AS code,
        arg_max(category, label_id) AS given_category,
        CASE WHEN max(label_id) % 5 = 0 THEN 'test' ELSE 'train' END AS split
    FROM product_labels
    WHERE category IS NOT NULL
    GROUP BY code
)
SELECT stock_code, min(description) AS description, given_category, coalesce(split, 'unlabelled') AS data_split
FROM product_catalog LEFT JOIN newest ON code = stock_code
GROUP BY stock_code, given_category, split
