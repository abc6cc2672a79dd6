-- uses: description_conflicts
WITH leaders AS (
    SELECT
        *,
        EXISTS (
            FROM description_rules r
            WHERE r.rule_kind = 'exclude'
                AND r.description = v.description
                AND coalesce(r.stock_code, v.stock_code) = v.stock_code
        ) AS barred
    FROM description_conflicts v
    QUALIFY net_quantity = max(net_quantity) OVER (PARTITION BY stock_code)
)
SELECT
    stock_code,
    min(description) FILTER (NOT barred) AS winner,
    max(net_quantity) AS top_quantity,
    count(*) AS top_variants
FROM leaders
GROUP BY stock_code
