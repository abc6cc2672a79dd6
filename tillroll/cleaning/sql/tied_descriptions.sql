-- uses: dominant_descriptions
SELECT stock_code, description, net_quantity, line_count, description IS NOT DISTINCT FROM winner AS wins
FROM description_conflicts JOIN dominant_descriptions USING (stock_code)
WHERE top_variants > 1 AND net_quantity = top_quantity
