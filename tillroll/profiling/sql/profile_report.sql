WITH declared(place, column_name, data_type) AS (
    VALUES
        (1, 'invoice', 'string'),
        (2, 'stock_code', 'string'),
        (3, 'description', 'string'),
        (4, 'quantity', 'bigint'),
        (5, 'invoice_ts', 'timestamp_ntz'),
        (6, 'price', 'decimal(18,3)'),
        (7, 'customer_id', 'bigint'),
        (8, 'country', 'string')
), cells AS (
    SELECT
        unnest(range(1, 9)) AS place,
        unnest([invoice, stock_code, description, NULL, invoice_ts::VARCHAR, NULL, NULL, country]) AS text,
        unnest([NULL, NULL, NULL, quantity::DOUBLE, NULL, price::DOUBLE, customer_id::DOUBLE, NULL]) AS number
    FROM invoice_lines
)
SELECT
    column_name,
    data_type,
    count(cells.place) AS row_count,
    count(text) + count(number) AS non_null,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM declared LEFT JOIN cells USING (place)
GROUP BY column_name, data_type
