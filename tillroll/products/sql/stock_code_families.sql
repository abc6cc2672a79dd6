-- uses: normalize_text
SELECT
    regexp_replace(stock_code, '[A-Z]', '', 'g') AS family,
    count(DISTINCT stock_code) AS code_count,
    string_agg(DISTINCT stock_code, ', ' ORDER BY stock_code) AS codes,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
    coalesce(sum(price::DECIMAL(38, 3) * quantity), 0) AS revenue
FROM normalize_text
WHERE NOT coalesce(contains(invoice, 'C'), false) AND family <> ''
GROUP BY family
