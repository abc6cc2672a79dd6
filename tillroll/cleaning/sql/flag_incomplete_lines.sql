-- uses: normalize_text
SELECT
    * EXCLUDE (orig_description, country),
    CASE WHEN lower(country) NOT IN ('', 'missing') THEN country END AS country,
    quantity IS NULL AS no_quantity,
    invoice_ts IS NULL AS no_date,
    price IS NULL AS no_price,
    customer_id IS NULL AS no_customer,
    no_quantity OR no_date OR no_price OR no_customer AS incomplete
FROM normalize_text
