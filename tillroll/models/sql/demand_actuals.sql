-- uses: sales
WITH test_months AS (
    SELECT (max(month_start) - to_months(back::INTEGER))::DATE AS month_start
    FROM sales, range(3) AS t(back)
    GROUP BY back
)
SELECT
    stock_code,
    test_months.month_start,
    sum(if(sales.month_start = test_months.month_start, quantity, 0))::BIGINT AS actual_units,
    sum(if(sales.month_start = test_months.month_start - INTERVAL 1 YEAR, quantity, 0))::BIGINT AS year_ago_units
FROM sales, test_months
GROUP BY stock_code, test_months.month_start
HAVING min(sales.month_start) < (SELECT min(month_start) FROM test_months)
