-- uses: clean_lines
SELECT *, price::DECIMAL(38, 3) * quantity AS amount
FROM clean_lines
WHERE NOT cancelled_order AND customer_id IS NOT NULL
