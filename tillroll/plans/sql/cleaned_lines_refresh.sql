-- uses: ledger_with_feed, reconcile_descriptions
SELECT
    invoice,
    n.stock_code,
    merged.final_description AS description,
    orig_description,
    customer_id,
    country,
    quantity,
    price,
    invoice_ts,
    invoice_ts::DATE AS invoice_date,
    strftime(invoice_ts, '%H:%M:%S') AS invoice_time,
    coalesce(contains(invoice, 'C'), false) AS cancelled_order,
    merged.issue_category IS NOT NULL AS issue_with_item,
    merged.issue_category,
    coalesce(quantity <= 0, false) AS quantity_leq_zero,
    merged.final_description IS NULL AS no_description_or_price,
    coalesce(price < 0, false) AS price_is_credit,
    message_id,
    message_id IS NULL AND (
        merged.final_description IS DISTINCT FROM earlier.final_description
        OR merged.issue_category IS DISTINCT FROM earlier.issue_category
    ) AS restated
FROM {normalize_text over ledger_with_feed} n
JOIN {reconcile_descriptions over ledger_with_feed} merged
    ON n.stock_code IS NOT DISTINCT FROM merged.stock_code AND n.description IS NOT DISTINCT FROM merged.description
LEFT JOIN reconcile_descriptions earlier
    ON n.stock_code IS NOT DISTINCT FROM earlier.stock_code AND n.description IS NOT DISTINCT FROM earlier.description
