-- uses: document_words
-- The basic counts of every document, and whether they break a base rule.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
), placed AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM numbered
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), repeats AS (
    SELECT row_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, three) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS repeated FROM repeats, range(3) AS steps(step) GROUP BY row_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM numbered LEFT JOIN covered USING (row_id)
