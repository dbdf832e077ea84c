-- Pickups and dropoffs per lookup zone and monthly slice, zero when none.
WITH t AS (SELECT right(regexp_replace(source_file, '\.parquet$', ''), 2) AS slice, PULocationID, DOLocationID FROM trips),
z AS (SELECT DISTINCT LocationID AS zone_id, Zone AS zone, Borough AS borough FROM zones),
s AS (SELECT DISTINCT slice FROM t),
pu AS (SELECT PULocationID AS zone_id, slice, count(*) AS n FROM t GROUP BY 1, 2),
dn AS (SELECT DOLocationID AS zone_id, slice, count(*) AS n FROM t GROUP BY 1, 2)
SELECT z.zone_id, s.slice, z.zone, z.borough, CAST(coalesce(pu.n, 0) AS BIGINT) AS pickups, CAST(coalesce(dn.n, 0) AS BIGINT) AS dropoffs
FROM z CROSS JOIN s LEFT JOIN pu ON pu.zone_id = z.zone_id AND pu.slice = s.slice
LEFT JOIN dn ON dn.zone_id = z.zone_id AND dn.slice = s.slice ORDER BY 1, 2
