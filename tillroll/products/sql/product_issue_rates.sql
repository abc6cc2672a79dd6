-- uses: clean_lines
WITH main_issues AS (
    SELECT stock_code, issue_category AS main_issue
    FROM clean_lines
    WHERE issue_with_item
    GROUP BY stock_code, issue_category
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, issue_category) = 1
)
SELECT
    stock_code,
    count(*) AS line_count,
    count(*) FILTER (cancelled_order) AS cancelled_lines,
    count(*) FILTER (issue_with_item) AS issue_lines,
    cancelled_lines / line_count AS cancel_rate,
    issue_lines / line_count AS issue_rate,
    coalesce(sum(quantity) FILTER (issue_with_item), 0)::BIGINT AS issue_quantity,
    main_issue
FROM clean_lines LEFT JOIN main_issues USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY stock_code, main_issue
