-- Pearson correlation of every ordered pair of point columns on pairwise-complete rows.
WITH w AS (SELECT point_id, x0, x1, x2, x3, x4, x5, CAST(y AS DOUBLE) AS y, target FROM points),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR col IN (x0, x1, x2, x3, x4, x5, y, target))),
p AS (SELECT a.col AS a, b.col AS b, a.v AS va, b.v AS vb FROM l a JOIN l b USING (point_id)),
c AS (SELECT a, b, regr_sxy(vb, va) / sqrt(regr_sxx(vb, va) * regr_syy(vb, va)) AS r FROM p GROUP BY a, b)
SELECT a, b, CASE WHEN a = b THEN (CASE WHEN isfinite(r) THEN 1.0 END) WHEN isfinite(r) THEN r END AS corr FROM c
