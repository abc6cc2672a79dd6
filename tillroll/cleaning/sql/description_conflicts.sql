-- uses: description_variants
SELECT stock_code, description, net_quantity, line_count, count(*) OVER (PARTITION BY stock_code) AS variant_count
FROM description_variants
QUALIFY variant_count > 1
