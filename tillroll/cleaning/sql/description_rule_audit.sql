-- uses: normalize_text
WITH counted AS (
    SELECT
        *,
        (
            SELECT count(*) FROM normalize_text n
            WHERE r.rule_kind = 'override' AND n.stock_code = r.stock_code
                OR r.rule_kind = 'exclude'
                    AND n.description = r.description
                    AND (r.stock_code IS NULL OR n.stock_code = r.stock_code)
        ) AS matching_lines
    FROM description_rules r
)
SELECT
    *,
    CASE
        WHEN rule_id < max(rule_id) OVER same_lines THEN 'superseded'
        WHEN matching_lines = 0 THEN 'unused'
        ELSE 'active'
    END AS status
FROM counted
WINDOW same_lines AS (PARTITION BY rule_kind, stock_code, CASE WHEN rule_kind <> 'override' THEN description END)
