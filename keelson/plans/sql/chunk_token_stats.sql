-- Documents, tokens and top three words per run of three consecutive documents (by source, line number).
WITH d AS (SELECT source, line_no, doc_id,
                  regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
           FROM seed_docs),
k AS (SELECT *, (row_number() OVER (ORDER BY source, line_no, doc_id) - 1) // 3 AS chunk_id FROM d WHERE len(toks) > 0),
w AS (SELECT chunk_id, unnest(toks) AS word FROM k),
c AS (SELECT chunk_id, word, count(*) AS n FROM w GROUP BY chunk_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY chunk_id ORDER BY n DESC, word ASC) AS rk FROM c),
top AS (SELECT chunk_id, list(word ORDER BY rk) AS top_words FROM r WHERE rk <= 3 GROUP BY chunk_id)
SELECT CAST(k.chunk_id AS BIGINT) AS chunk_id, CAST(count(*) AS INTEGER) AS documents, CAST(sum(len(toks)) AS BIGINT) AS tokens,
       any_value(top.top_words) AS top_words
FROM k LEFT JOIN top USING (chunk_id) GROUP BY k.chunk_id ORDER BY 1
