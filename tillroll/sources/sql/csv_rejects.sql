-- uses: csv_records
SELECT file_name, raw_text, reason FROM csv_records WHERE reason IS NOT NULL
