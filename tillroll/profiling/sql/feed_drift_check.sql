-- uses: normalize_text, messages
WITH cells AS (
    SELECT
        date_trunc('month', sent_at)::DATE AS month_start,
        unnest(['stock_code', 'description', 'customer_id', 'country', 'quantity', 'price']) AS column_name,
        unnest([stock_code, description, customer_id::VARCHAR, country, quantity::VARCHAR, price::VARCHAR]) AS value
    FROM (FROM {normalize_text over messages} UNION ALL BY NAME FROM normalize_text)
), counted AS (
    SELECT
        months.month_start,
        column_name,
        value,
        count(cells.month_start) AS new,
        count(*) - count(cells.month_start) AS old
    FROM (SELECT DISTINCT month_start FROM cells WHERE month_start IS NOT NULL) months
    JOIN cells ON cells.month_start IS NULL OR cells.month_start = months.month_start
    GROUP BY ALL
), gaps AS (
    SELECT *, new / nullif(sum(new) OVER own, 0) - old / nullif(sum(old) OVER own, 0) AS gap
    FROM counted
    WHERE value IS NOT NULL
    WINDOW own AS (PARTITION BY month_start, column_name)
), distances AS (
    SELECT
        month_start,
        column_name,
        if(column_name IN ('quantity', 'price'), max(abs(up_to)), sum(abs(gap)) / 2) AS distance
    FROM (
        SELECT
            *,
            sum(gap) OVER (PARTITION BY month_start, column_name ORDER BY try_cast(value AS DECIMAL(38, 3))) AS up_to
        FROM gaps
    )
    GROUP BY month_start, column_name
)
SELECT
    month_start,
    column_name,
    sum(new)::BIGINT AS feed_lines,
    sum(if(old = 0 AND value IS NOT NULL, new, 0))::BIGINT AS unseen_lines,
    sum(if(value IS NULL, new, 0)) / sum(new) AS feed_null_share,
    sum(if(value IS NULL, old, 0)) / nullif(sum(old), 0) AS ledger_null_share,
    any_value(distance) AS distance
FROM counted LEFT JOIN distances USING (month_start, column_name)
GROUP BY month_start, column_name
