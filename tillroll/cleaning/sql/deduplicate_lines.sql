SELECT *, count(*) AS copies
FROM (SELECT * REPLACE (upper(replace(stock_code, 'ß', 'SS')) AS stock_code) FROM invoice_lines)
GROUP BY ALL
