-- uses: classify_issues
WITH newest AS (
    SELECT
        regexp_replace(note_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            .replace('x40cm', 'X40CM').replace('x45cm', 'X45CM').replace('x30CM', 'X30CM').replace('x30cm', 'X30CM')
            .replace('TRADITIONAl', 'TRADITIONAL').replace('No', 'NO') AS description,
        arg_max(category, note_id) AS given_category,
        CASE WHEN max(note_id) % 5 = 0 THEN 'test' ELSE 'train' END AS split
    FROM note_labels
    WHERE note_text IS NOT NULL AND category IS NOT NULL
    GROUP BY description
)
SELECT
    description,
    issue_category IS NOT NULL AS in_ledger,
    given_category,
    coalesce(split, 'unlabelled') AS data_split,
    CASE
        WHEN regexp_matches(lower(description), 'wrongly|mix up') THEN 'Mix up'
        WHEN regexp_matches(lower(description), 'lost|missing') THEN 'Missing from order'
        WHEN regexp_matches(lower(description), 'entry|error') THEN 'Wrong Entry'
        WHEN regexp_matches(lower(description), 'dotcom|ebay|amazon') THEN 'Online (?)'
        WHEN regexp_matches(lower(description), 'credit|incorrect|wrong') THEN 'Wrong Item'
        WHEN regexp_matches(
            lower(description), 'damage|dirty|throw|wet|discolour|faulty|mouldy|unsale|crush|crack|broke|damges|rust'
        ) THEN 'Damaged'
        ELSE 'Unclassified'
    END AS keyword_category
FROM classify_issues FULL JOIN newest USING (description)
