-- uses: normalize_text
FROM normalize_text
WHERE stock_code IS NOT NULL
    AND regexp_matches(description, '\p{Lu}')
    AND NOT regexp_matches(description, '[\p{Ll}\p{Lt}ªº]')
