-- uses: reconcile_descriptions
SELECT
    invoice,
    n.stock_code,
    final_description AS description,
    orig_description,
    customer_id,
    country,
    quantity,
    price,
    invoice_ts,
    invoice_ts::DATE AS invoice_date,
    strftime(invoice_ts, '%H:%M:%S') AS invoice_time,
    coalesce(contains(invoice, 'C'), false) AS cancelled_order,
    issue_category IS NOT NULL AS issue_with_item,
    issue_category,
    coalesce(quantity <= 0, false) AS quantity_leq_zero,
    final_description IS NULL AS no_description_or_price,
    coalesce(price < 0, false) AS price_is_credit
FROM normalize_text n
JOIN reconcile_descriptions m
    ON n.stock_code IS NOT DISTINCT FROM m.stock_code AND n.description IS NOT DISTINCT FROM m.description
