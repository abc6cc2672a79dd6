-- uses: reconcile_descriptions, clean_lines
-- Reads a ledger of distinct lines with their copies.
WITH offered AS (
    SELECT stock_code, min(description) AS offer
    FROM clean_lines
    WHERE description <> ''
    GROUP BY stock_code
    HAVING count(DISTINCT description) = 1
), donors AS (
    SELECT stock_code, invoice_ts AS donor_ts, min(price) AS donor_price
    FROM clean_lines
    WHERE price > 0 AND invoice_ts IS NOT NULL AND NOT cancelled_order
    GROUP BY ALL
), filled AS (
    SELECT
        invoice,
        n.stock_code,
        coalesce(final_description, offer) AS description,
        orig_description,
        customer_id,
        CASE WHEN lower(country) NOT IN ('', 'missing') THEN country END AS country,
        quantity,
        coalesce(n.price, donor_price) AS price,
        invoice_ts,
        issue_category,
        copies,
        final_description IS NULL AND offer IS NOT NULL AS description_filled,
        n.price IS NULL AND donor_price IS NOT NULL AS price_filled
    FROM normalize_text n
    JOIN reconcile_descriptions m
        ON n.stock_code IS NOT DISTINCT FROM m.stock_code AND n.description IS NOT DISTINCT FROM m.description
    LEFT JOIN offered ON offered.stock_code = n.stock_code
    ASOF LEFT JOIN donors ON donors.stock_code = n.stock_code AND invoice_ts >= donor_ts
)
SELECT
    *,
    CASE
        WHEN contains(invoice, 'C') THEN 'cancelled'
        WHEN issue_category IS NOT NULL THEN 'issue'
        WHEN price < 0 THEN 'credit'
        WHEN quantity <= 0 THEN 'no_units'
        WHEN description IS NULL OR quantity IS NULL OR invoice_ts IS NULL OR price IS NULL OR customer_id IS NULL
            THEN 'incomplete'
        ELSE 'ready'
    END AS outcome
FROM filled
