-- Per side and amount column on card trips: finite count, non-positive share, quartiles of the positives.
WITH s AS (SELECT CASE right(regexp_replace(source_file, '\.parquet$', ''), 2) WHEN '01' THEN 'ref' ELSE 'cur' END AS side,
                  trip_distance, fare_amount, tip_amount, total_amount
           FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) IN ('01', '04') AND payment_type = 1),
l AS (SELECT * FROM s UNPIVOT (v FOR feature IN (trip_distance, fare_amount, tip_amount, total_amount))),
f AS (SELECT * FROM l WHERE isfinite(v)),
cap AS (SELECT side, feature, count(*) FILTER (WHERE v > 0) AS npos, quantile_cont(v, 0.995) FILTER (WHERE v > 0) AS cap
        FROM f GROUP BY side, feature),
pos AS (SELECT f.side, f.feature, CASE WHEN npos > 20 THEN least(v, cap) ELSE v END AS c
        FROM f JOIN cap USING (side, feature) WHERE v > 0),
q AS (SELECT side, feature, quantile_cont(c, [0.25, 0.5, 0.75]) AS q FROM pos GROUP BY side, feature),
n AS (SELECT side, feature, count(*) AS n, count(*) FILTER (WHERE v <= 0) AS np FROM f GROUP BY side, feature)
SELECT n.side, n.feature, CAST(n.n AS BIGINT) AS n, n.np / n.n AS nonpos_share, q.q[1] AS q25, q.q[2] AS q50, q.q[3] AS q75
FROM n LEFT JOIN q USING (side, feature)
