-- uses: measure_values
WITH kept AS (
    FROM measure_values
    WHERE measure_value IS NOT NULL
), ranges AS (
    SELECT
        measure,
        CASE WHEN min(measure_value) = max(measure_value) THEN 0.5 ELSE 0 END AS margin,
        min(measure_value) - margin AS low,
        max(measure_value) + margin - low AS width
    FROM kept
    GROUP BY measure
)
SELECT
    measure,
    bin_no::INTEGER AS bin_no,
    (10 * low + (bin_no - 1) * width)::DOUBLE / 10 AS lower_edge,
    (10 * low + bin_no * width)::DOUBLE / 10 AS upper_edge,
    count(*) FILTER (
        10 * (measure_value - low) >= (bin_no - 1) * width
        AND (10 * (measure_value - low) < bin_no * width OR bin_no = 10)
    ) AS customers
FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM ranges) JOIN kept USING (measure)
GROUP BY ALL
