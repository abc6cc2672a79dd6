-- uses: classify_issues
WITH keyed AS (
    SELECT
        description,
        regexp_replace(regexp_replace(description, '[\x80-\xff]', '', 'g'), '[^\pL\pN_]+', ' ', 'g')
            .lower().trim().string_split(' ').list_sort().array_to_string(' ') AS key
    FROM classify_issues
), compared AS (
    -- Entry k of "ends" is the shortest start of b's key that has k - 1 letters in common with a's letters so far.
    SELECT
        a.description,
        b.description AS potential_match,
        length(a.key) + length(b.key) AS letters,
        len(list_reduce(
            [[unicode(letter)::BIGINT] FOR letter IN regexp_extract_all(a.key, '.')],
            lambda ends, letter: list_filter(
                [0] || list_transform(
                    ends,
                    lambda stop, k: least(ends[k + 1], stop + nullif(instr(b.key[stop + 1:], chr(letter[1]::INT)), 0))
                ),
                lambda stop: stop IS NOT NULL
            ),
            [0::BIGINT]
        )) - 1 AS common
    FROM keyed a, keyed b
)
SELECT
    description,
    (row_number() OVER (PARTITION BY description ORDER BY score_sort DESC, potential_match))::INTEGER AS match_rank,
    potential_match,
    score_sort
FROM (SELECT *, coalesce(round_even(200 * common / nullif(letters, 0), 0), 100)::INTEGER AS score_sort FROM compared)
QUALIFY match_rank <= 5
