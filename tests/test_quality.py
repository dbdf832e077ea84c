import os

import pytest

from keelson.operators import quality
from keelson.plans import taxi_checks
from keelson.sources.tables import read_table
from tests.oracle import assert_same_rows, duck_rows

APRIL = "right(regexp_replace(source_file, '\\.parquet$', ''), 2) = '04'"


def test_missingness_matches_direct_counts(spark, sf):
    got = {r["column"]: (r["missing"], r["n_distinct"]) for r in taxi_checks.missingness_profile(spark, sf).collect()}
    for col in ["VendorID", "store_and_fwd_flag", "payment_type", "ehail_fee", "trip_distance"]:
        sql = (f"SELECT count(*) FILTER (WHERE {col} IS NULL), count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL "
               f"THEN 1 ELSE 0 END) FROM trips WHERE {APRIL}")
        assert got[col] == duck_rows(sql, sf)[0]


def test_unknown_keys_match_anti_join(spark, sf):
    got = [tuple(r) for r in taxi_checks.unknown_zone_keys(spark, sf).collect()]
    sql = f"""
      WITH k AS (SELECT 'PULocationID' AS c, PULocationID AS key FROM trips WHERE {APRIL}
                 UNION ALL SELECT 'DOLocationID', DOLocationID FROM trips WHERE {APRIL})
      SELECT c, count(key), count(key) FILTER (WHERE key NOT IN (SELECT LocationID FROM zones)),
             count(key) FILTER (WHERE key NOT IN (SELECT LocationID FROM zones)) / count(key)
      FROM k WHERE key IS NOT NULL GROUP BY c"""
    assert_same_rows(got, duck_rows(sql, sf))


def test_duplicates_count_identical_rows(spark):
    rows = [(1, None), (1, None), (1, 2.0), (2, 2.0), (2, 2.0), (2, 2.0)]
    df = spark.createDataFrame(rows, "a int, b double")
    out = quality.duplicate_rows(df).collect()[0]
    assert (out["n_rows"], out["duplicate_rows"]) == (6, 3)


def test_range_check_empty_column_is_fully_bad(spark):
    df = spark.createDataFrame([(None,), (None,)], "trip_distance double")
    out = quality.range_check(df).collect()[0]
    assert out["n_valid"] == 0 and out["bad_frac"] == 1.0


def test_hard_gate_reasons_sorted(spark):
    # made-up batch for the test: one reversed trip and a missing tip in two rows
    rows = [("2020-04-01 10:00:00", "2020-04-01 09:00:00", None, 1.0)] * 2
    df = spark.createDataFrame(rows, "p string, d string, tip_amount double, trip_distance double").selectExpr(
        "CAST(p AS timestamp_ntz) AS lpep_pickup_datetime", "CAST(d AS timestamp_ntz) AS lpep_dropoff_datetime",
        "tip_amount", "trip_distance")
    out = quality.hard_gate(df, "04").collect()[0]
    assert out["reject"] and out["reasons"] == sorted(out["reasons"])
    assert {"invalid_datetimes", "missing_columns", "missing_target"} <= set(out["reasons"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_report_summarises_its_written_tables_like_a_direct_run(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r["metric"]: (r["value"], r["headline"]) for r in taxi_checks.integrity_report(spark, tables).collect()}
    direct = quality.integrity_metrics(taxi_checks.month(spark, tables, taxi_checks.CURRENT_MONTH),
                                       read_table(spark, tables, "zones"))
    want = {r["metric"]: (r["value"], r["headline"]) for r in direct.collect()}
    assert got.keys() == want.keys()
    for metric, (value, headline) in want.items():
        assert got[metric][1] == headline
        if value is None or value != value:
            assert got[metric][0] is None or got[metric][0] != got[metric][0], metric
        else:
            assert got[metric][0] == pytest.approx(value, rel=1e-12, abs=1e-15), metric
