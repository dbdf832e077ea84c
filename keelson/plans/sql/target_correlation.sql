-- Pearson correlation of each numeric column with the tip on month-01 card trips, by absolute value.
WITH s AS (SELECT * FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01' AND payment_type = 1),
w AS (SELECT tip_amount AS __t, COLUMNS(* EXCLUDE (trip_id, tip_amount, lpep_pickup_datetime, lpep_dropoff_datetime,
                                                   store_and_fwd_flag, ehail_fee, source_file))::DOUBLE FROM s),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (__t))))),
c AS (SELECT col, regr_count(__t, v) AS n, regr_sxy(__t, v) / sqrt(regr_sxx(__t, v) * regr_syy(__t, v)) AS r
      FROM l GROUP BY col)
SELECT col AS "column", CAST(n AS BIGINT) AS n_pairs, CASE WHEN n >= 2 AND isfinite(r) THEN r END AS corr
FROM c ORDER BY abs(corr) DESC NULLS LAST, "column"
