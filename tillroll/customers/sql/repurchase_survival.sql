-- uses: purchases
WITH days AS (
    SELECT DISTINCT customer_id, day FROM purchases WHERE day IS NOT NULL
), waits AS (
    SELECT
        row_number() OVER in_order AS orders,
        CASE WHEN orders <= 3 THEN 1 WHEN orders <= 8 THEN 2 WHEN orders <= 35 THEN 3 ELSE 4 END AS frequency,
        lead(day) OVER in_order AS came_back,
        (coalesce(came_back, max(day) OVER ()) - day)::INTEGER AS wait_days
    FROM days
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY day)
), lengths AS (
    SELECT
        frequency,
        wait_days,
        (SELECT count(*) FROM waits w WHERE w.frequency = waits.frequency AND w.wait_days >= waits.wait_days)
            AS at_risk,
        count(came_back) AS returned,
        count(*) - count(came_back) AS still_open
    FROM waits
    GROUP BY frequency, wait_days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY frequency ORDER BY wait_days) AS survival FROM lengths
