-- uses: rfm_monthly_snapshots
SELECT
    as_of_date,
    from_segment,
    segment AS to_segment,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY as_of_date, from_segment) AS share
FROM (
    SELECT *, lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY as_of_date) AS from_segment
    FROM rfm_monthly_snapshots
)
GROUP BY as_of_date, from_segment, segment
