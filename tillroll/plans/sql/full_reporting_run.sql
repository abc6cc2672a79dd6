-- uses: csv_load
FROM {reporting_lines over csv_load}
