-- uses: fuzzy_pairs
SELECT description, score_sort, string_agg(potential_match, ', ' ORDER BY potential_match) AS potential_match
FROM fuzzy_pairs
GROUP BY ALL
ORDER BY score_sort DESC, description
