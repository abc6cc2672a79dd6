-- uses: classify_issues
WITH words AS (
    SELECT DISTINCT description AS note, unnest(regexp_extract_all(lower(description), '\pL+')) AS word
    FROM classify_issues
    WHERE issue_category = 'Unclassified'
), repaired AS (
    SELECT coalesce(CASE WHEN contains(description, 'check') THEN winner END, description) AS note
    FROM normalize_text LEFT JOIN dominant_descriptions USING (stock_code)
)
SELECT word, count(DISTINCT note) AS note_count, count(*) AS line_count, min(note) AS example_note
FROM words JOIN repaired USING (note)
GROUP BY word
