-- uses: rfm_segments
WITH refunds AS (
    SELECT customer_id, sum(price::DECIMAL(38, 3) * quantity) AS amount
    FROM invoice_lines
    WHERE contains(invoice, 'C')
    GROUP BY customer_id
), netted AS (
    SELECT
        * EXCLUDE (monetary),
        coalesce(amount, 0) AS cancelled_amount,
        total_spent + cancelled_amount AS net,
        CASE WHEN net <= 1000 THEN 1 WHEN net <= 10000 THEN 2 WHEN net <= 100000 THEN 3 ELSE 4 END AS monetary
    FROM rfm_segments LEFT JOIN refunds USING (customer_id)
)
SELECT customer_id, total_spent, cancelled_amount, net AS net_spent, netted.segment, n.segment AS net_segment
FROM netted LEFT JOIN segment_names n USING (recency, frequency, monetary)
