-- uses: messages
SELECT
    message_id,
    sent_at,
    * EXCLUDE (message_id, sent_at),
    invoice_ts::DATE AS invoice_date,
    coalesce(contains(invoice, 'C'), false) AS cancelled_order,
    coalesce(quantity <= 0, false) AS quantity_leq_zero,
    coalesce(price < 0, false) AS price_is_credit
FROM {normalize_text over messages}
