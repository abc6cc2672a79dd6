-- uses: clean_lines
SELECT
    issue_category,
    [upper(word[1]) || word[2:] FOR word IN string_split(replace(issue_category, '?', ' '), ' ')]
        .array_to_string(' ') AS label,
    count(*) AS row_count,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity
FROM clean_lines
WHERE issue_with_item
GROUP BY issue_category
