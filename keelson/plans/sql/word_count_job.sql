-- Case-sensitive counts of whitespace-separated tokens, reducer bucket and frequency rank.
WITH t AS (SELECT unnest(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
           FROM seed_docs),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT word, CAST(n AS BIGINT) AS count,
       CAST(CASE WHEN lower(left(word, 1)) <= 'i' THEN 0 WHEN lower(left(word, 1)) <= 'r' THEN 1 ELSE 2 END AS INTEGER) AS bucket,
       CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank
FROM c
