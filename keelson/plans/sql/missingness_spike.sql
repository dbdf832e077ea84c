-- Null share of each column in months 01 and 04, the increase, and a warning above 0.01.
WITH r AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01')
           UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))),
c AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04')
      UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))),
rf AS (SELECT col, count(*) FILTER (WHERE v IS NULL) / count(*) AS f FROM r GROUP BY col),
cf AS (SELECT col, count(*) FILTER (WHERE v IS NULL) / count(*) AS f FROM c GROUP BY col)
SELECT cf.col AS "column", rf.f AS ref_frac, cf.f AS cur_frac, cf.f - rf.f AS increase, (cf.f - rf.f) > 0.01 AS warn
FROM cf JOIN rf USING (col)
