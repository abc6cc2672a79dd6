-- uses: named_lines
WITH RECURSIVE names AS (
    SELECT DISTINCT stock_code, description FROM named_lines WHERE price > 0
), reached(stock_code, origin) AS (
    SELECT stock_code, stock_code FROM names
    UNION
    SELECT other.stock_code, origin
    FROM reached JOIN names USING (stock_code) JOIN names other USING (description)
    WHERE origin < other.stock_code
), placed AS (
    SELECT stock_code, min(origin) AS group_code FROM reached GROUP BY stock_code
), sizes AS (
    SELECT group_code, count(DISTINCT stock_code) AS group_size, count(DISTINCT description) AS name_count
    FROM placed JOIN names USING (stock_code)
    GROUP BY group_code
)
SELECT stock_code, group_code, group_size, name_count
FROM placed JOIN sizes USING (group_code)
