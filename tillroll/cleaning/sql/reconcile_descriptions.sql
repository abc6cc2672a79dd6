-- uses: classify_issues
WITH second_leaders AS (
    SELECT * FROM repair_placeholders
    WHERE still_conflicting
    QUALIFY net_quantity = max(net_quantity) OVER (PARTITION BY stock_code)
), second_winners AS (
    SELECT stock_code, min(description) AS second_winner
    FROM second_leaders v
    WHERE NOT EXISTS (
        FROM description_rules r
        WHERE r.rule_kind = 'exclude'
            AND r.description = v.description
            AND coalesce(r.stock_code, v.stock_code) = v.stock_code
    )
    GROUP BY stock_code
), overrides AS (
    SELECT stock_code, arg_max(description, rule_id) AS forced
    FROM description_rules
    WHERE rule_kind = 'override'
    GROUP BY stock_code
), repaired AS (
    SELECT *, coalesce(CASE WHEN contains(description, 'check') THEN winner END, description) AS new_text
    FROM (SELECT stock_code, description, count(*) AS line_count FROM normalize_text GROUP BY ALL)
    LEFT JOIN dominant_descriptions USING (stock_code)
)
SELECT
    stock_code,
    repaired.description,
    coalesce(forced, CASE WHEN new_text IS NOT NULL THEN second_winner END, new_text) AS final_description,
    issue_category,
    line_count
FROM repaired
LEFT JOIN second_winners USING (stock_code)
LEFT JOIN overrides USING (stock_code)
LEFT JOIN classify_issues ON classify_issues.description = new_text
