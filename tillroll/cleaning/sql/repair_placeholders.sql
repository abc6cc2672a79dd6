-- uses: dominant_descriptions
WITH repaired AS (
    SELECT *, coalesce(CASE WHEN contains(description, 'check') THEN winner END, description) AS new_text
    FROM description_conflicts JOIN dominant_descriptions USING (stock_code)
)
SELECT
    stock_code,
    new_text AS description,
    sum(net_quantity)::BIGINT AS net_quantity,
    sum(CASE WHEN new_text <> repaired.description THEN line_count ELSE 0 END)::BIGINT AS repaired_lines,
    count(*) OVER (PARTITION BY stock_code) > 1 AS still_conflicting
FROM repaired
GROUP BY stock_code, new_text
