-- uses: repair_placeholders
SELECT DISTINCT
    description,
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
    END AS issue_category
FROM repair_placeholders
WHERE still_conflicting
    AND NOT (regexp_matches(description, '\p{Lu}') AND NOT regexp_matches(description, '[\p{Ll}\p{Lt}ªº]'))
