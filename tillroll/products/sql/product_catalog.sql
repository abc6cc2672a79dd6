-- uses: clean_lines
SELECT DISTINCT stock_code, description
FROM clean_lines
WHERE NOT cancelled_order AND stock_code IS NOT NULL AND description IS NOT NULL
