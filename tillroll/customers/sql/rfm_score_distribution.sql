-- uses: rfm_segments
SELECT
    ['recency', 'frequency', 'monetary'][n // 4 + 1] AS measure,
    (n % 4 + 1)::INTEGER AS score,
    (SELECT count(*) FROM rfm_segments WHERE [recency, frequency, monetary][n // 4 + 1] = n % 4 + 1) AS customers
FROM range(12) cells(n)
