-- uses: csv_records
SELECT
    file_name,
    count(*) FILTER (reason IS NULL) AS loaded_lines,
    count(reason) AS rejected_lines,
    coalesce(sum(quantity) FILTER (reason IS NULL), 0)::BIGINT AS total_quantity,
    min(invoice_ts) FILTER (reason IS NULL) AS first_ts,
    max(invoice_ts) FILTER (reason IS NULL) AS last_ts
FROM csv_records
GROUP BY file_name
