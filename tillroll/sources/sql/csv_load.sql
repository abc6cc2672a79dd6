-- uses: csv_records
SELECT * EXCLUDE (raw_text, reason) FROM csv_records WHERE reason IS NULL
