FROM invoice_lines
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (sent_at) FROM invoice_feed
