-- uses: fuzzy_top_matches
SELECT description, potential_match, score_sort
FROM fuzzy_top_matches
WHERE score_sort >= 70 AND description > potential_match
