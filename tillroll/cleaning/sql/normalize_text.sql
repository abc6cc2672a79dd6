WITH stripped AS (
    SELECT
        regexp_replace(
            COLUMNS(['invoice', 'stock_code', 'description', 'country']),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ),
        * EXCLUDE (invoice, stock_code, description, country)
    FROM invoice_lines
)
SELECT
    invoice,
    upper(replace(stock_code, 'ß', 'SS')) AS stock_code,
    description
        .replace('x40cm', 'X40CM').replace('x45cm', 'X45CM').replace('x30CM', 'X30CM').replace('x30cm', 'X30CM')
        .replace('TRADITIONAl', 'TRADITIONAL').replace('No', 'NO') AS description,
    description AS orig_description,
    * EXCLUDE (invoice, stock_code, description, country),
    country
FROM stripped
