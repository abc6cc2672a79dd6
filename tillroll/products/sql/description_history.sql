-- uses: named_lines
WITH daily AS (
    SELECT stock_code, invoice_ts::DATE AS day, description
    FROM named_lines
    WHERE invoice_ts IS NOT NULL
    GROUP BY stock_code, day, description
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, description) = 1
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stock_code ORDER BY day)
            - row_number() OVER (PARTITION BY stock_code, description ORDER BY day) AS run
    FROM daily
)
SELECT
    stock_code,
    min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
    description,
    count(*) AS trading_days
FROM runs
GROUP BY stock_code, description, run
