-- uses: normalize_text
WITH RECURSIVE decisions AS (
    SELECT old_text, arg_max(new_text, merge_id) AS next_text
    FROM description_merges
    WHERE old_text IS NOT NULL AND new_text IS NOT NULL
    GROUP BY old_text
    HAVING next_text <> old_text
), paths(texts, line_count) AS (
    SELECT [orig_description], count(*) FROM normalize_text WHERE orig_description IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT list_append(texts, next_text), line_count
    FROM paths JOIN decisions ON old_text = texts[-1]
    WHERE NOT list_contains(texts, next_text)
)
SELECT
    texts[1] AS orig_description,
    coalesce(list_min(texts[list_position(texts, next_text):]), texts[-1]) AS merged_description,
    next_text IS NOT NULL AS ends_in_cycle,
    line_count
FROM paths LEFT JOIN decisions ON old_text = texts[-1]
WHERE next_text IS NULL OR list_contains(texts, next_text)
