-- uses: normalize_text
WITH members AS (
    SELECT invoice, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM normalize_text
    WHERE quantity > 0 AND stock_code IS NOT NULL AND NOT contains(invoice, 'C')
    GROUP BY invoice, stock_code
)
SELECT
    a.stock_code,
    (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INTEGER AS partner_rank,
    b.stock_code AS other_code,
    count(*) AS shared_baskets,
    count(*) / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT invoice) FROM members)) AS lift
FROM members a JOIN members b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
QUALIFY partner_rank <= 5
