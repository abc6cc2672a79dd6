-- uses: reporting_lines
SELECT
    grouping(month_start) = 0 AS by_month,
    grouping(country) = 0 AS by_country,
    grouping(segment) = 0 AS by_segment,
    month_start,
    country,
    segment,
    count(*) AS line_count,
    count(*) FILTER (issue_with_item) AS issue_lines,
    count(DISTINCT invoice) FILTER (NOT cancelled_order) AS invoices,
    count(DISTINCT customer_id) FILTER (NOT cancelled_order) AS customers,
    coalesce(sum(price::DECIMAL(38, 3) * quantity) FILTER (NOT cancelled_order), 0) AS revenue,
    coalesce(sum(price::DECIMAL(38, 3) * quantity) FILTER (cancelled_order), 0) AS cancelled_amount
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM reporting_lines)
GROUP BY CUBE (month_start, country, segment)
HAVING line_count > 0
