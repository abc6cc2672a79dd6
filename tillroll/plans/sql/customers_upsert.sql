-- uses: ledger_with_feed, rfm_segments
SELECT
    merged.*,
    earlier.segment AS previous_segment,
    CASE
        WHEN earlier.customer_id IS NULL THEN 'inserted'
        WHEN merged.customer_id IN (SELECT customer_id FROM {purchases over invoice_feed}) THEN 'updated'
        ELSE 'carried'
    END AS change_kind
FROM {rfm_segments over ledger_with_feed} merged
LEFT JOIN rfm_segments earlier ON earlier.customer_id = merged.customer_id
