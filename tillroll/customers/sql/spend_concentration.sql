-- uses: rfm_segments
SELECT
    customer_id,
    segment,
    total_spent,
    row_number() OVER by_spend AS spend_rank,
    sum(total_spent) OVER by_spend AS cumulative_spent,
    cumulative_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0)::DOUBLE AS cumulative_share
FROM rfm_segments
WINDOW by_spend AS (ORDER BY total_spent DESC, customer_id)
