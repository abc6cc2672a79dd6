-- uses: fuzzy_pairs
WITH RECURSIVE links AS (
    SELECT description AS one, potential_match AS other FROM fuzzy_pairs
    UNION ALL
    SELECT potential_match, description FROM fuzzy_pairs
), reached(description, origin) AS (
    SELECT description, description FROM classify_issues
    UNION
    SELECT other, origin FROM reached JOIN links ON one = description WHERE origin < other
)
SELECT description, issue_category, cluster_text, count(*) OVER (PARTITION BY cluster_text) AS cluster_size
FROM classify_issues
JOIN (SELECT description, min(origin) AS cluster_text FROM reached GROUP BY description) USING (description)
