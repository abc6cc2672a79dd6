WITH split AS (
    SELECT
        *,
        regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS well_formed,
        [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)
        ] AS fields,
        min(line_no) OVER (PARTITION BY file_name) AS header_no,
        first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS names,
        first(well_formed) OVER (PARTITION BY file_name ORDER BY line_no) AS header_well_formed
    FROM invoice_csv
), bound AS (
    SELECT
        *,
        ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'] AS wanted,
        [
            CASE WHEN text NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
                'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN text END
            FOR text IN [fields[list_position(names, name)] FOR name IN wanted]
        ] AS texts
    FROM split
    WHERE line_no > header_no AND raw_text <> ''
)
SELECT
    file_name,
    texts[1] AS invoice,
    texts[2] AS stock_code,
    texts[3] AS description,
    try_cast(texts[4] AS BIGINT) AS quantity,
    try_strptime(texts[5], '%Y-%m-%d %H:%M:%S') AS invoice_ts,
    try_cast(texts[6] AS DECIMAL(18, 3)) AS price,
    try_cast(texts[7] AS BIGINT) AS customer_id,
    texts[8] AS country,
    raw_text,
    CASE
        WHEN NOT header_well_formed OR list_sort([name FOR name IN names IF name IN wanted]) <> list_sort(wanted)
            THEN 'header'
        WHEN NOT well_formed OR len(fields) > len(names) THEN 'fields'
        WHEN NOT regexp_full_match(texts[4], '-?[0-9]{1,18}(\.0)?') THEN 'quantity'
        WHEN strftime(invoice_ts, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM texts[5] OR year(invoice_ts) < 1
            THEN 'timestamp'
        WHEN NOT regexp_full_match(texts[6], '-?[0-9]{1,15}(\.[0-9]{1,3})?') THEN 'price'
        WHEN NOT regexp_full_match(texts[7], '-?[0-9]{1,18}(\.0)?') THEN 'customer'
    END AS reason
FROM bound
