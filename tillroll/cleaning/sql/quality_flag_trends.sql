-- uses: clean_lines
SELECT
    date_trunc('month', invoice_date)::DATE AS month_start,
    count(*) AS line_count,
    count(*) FILTER (cancelled_order) AS cancelled_lines,
    count(*) FILTER (issue_with_item) AS issue_lines,
    count(*) FILTER (quantity_leq_zero) AS non_positive_lines,
    count(*) FILTER (no_description_or_price) AS undescribed_lines,
    count(*) FILTER (price_is_credit) AS credit_lines,
    count(*) FILTER (
        NOT (cancelled_order OR issue_with_item OR quantity_leq_zero OR no_description_or_price OR price_is_credit)
    ) AS unflagged_lines,
    count(*) FILTER (customer_id IS NULL) AS anonymous_lines,
    count(*) FILTER (description IS DISTINCT FROM orig_description) AS rewritten_lines
FROM clean_lines
GROUP BY ALL
