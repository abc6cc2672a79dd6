-- uses: measure_values, rfm_segments
WITH edges AS (
    SELECT
        measure,
        [
            min(measure_value) FILTER (reached >= 0.25),
            min(measure_value) FILTER (reached >= 0.5),
            min(measure_value) FILTER (reached >= 0.75)
        ] AS edges
    FROM (
        SELECT *, cume_dist() OVER (PARTITION BY measure ORDER BY measure_value) AS reached
        FROM measure_values
        WHERE measure_value IS NOT NULL
    )
    GROUP BY measure
), passed AS (
    SELECT customer_id, measure, len([edge FOR edge IN edges IF edge < measure_value])::INTEGER AS below
    FROM measure_values JOIN edges USING (measure)
    WHERE measure_value IS NOT NULL
), scored AS (
    SELECT
        customer_id,
        4 - any_value(below) FILTER (measure = 'days_since_last_purchase') AS recency,
        1 + any_value(below) FILTER (measure = 'number_of_orders') AS frequency,
        1 + any_value(below) FILTER (measure = 'total_spent') AS monetary
    FROM passed
    GROUP BY customer_id
)
SELECT scored.*, n.rfm_score, n.segment, fixed.segment AS fixed_segment
FROM scored
LEFT JOIN segment_names n USING (recency, frequency, monetary)
JOIN rfm_segments fixed USING (customer_id)
