-- Per reducer bucket: distinct words, tokens and the five most frequent words (ties by word).
WITH t AS (SELECT unnest(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
           FROM seed_docs),
c AS (SELECT word, count(*) AS n,
             CASE WHEN lower(left(word, 1)) <= 'i' THEN 0 WHEN lower(left(word, 1)) <= 'r' THEN 1 ELSE 2 END AS bucket
      FROM t GROUP BY word),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, word ASC) AS rk FROM c)
SELECT CAST(bucket AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS distinct_words, CAST(sum(n) AS BIGINT) AS tokens,
       list(word ORDER BY rk) FILTER (WHERE rk <= 5) AS top_words
FROM r GROUP BY bucket ORDER BY bucket
