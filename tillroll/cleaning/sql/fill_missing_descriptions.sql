-- uses: clean_lines
WITH offered AS (
    SELECT stock_code, count(DISTINCT description) AS texts, min(description) AS text
    FROM clean_lines
    WHERE description <> ''
    GROUP BY stock_code
)
SELECT
    invoice,
    stock_code,
    invoice_ts,
    quantity,
    CASE WHEN texts = 1 THEN text END AS filled_description,
    coalesce(texts, 0) AS candidates
FROM clean_lines LEFT JOIN offered USING (stock_code)
WHERE description IS NULL
