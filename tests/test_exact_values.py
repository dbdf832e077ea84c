"""Values that a coarser representation would merge or lose."""

from keelson.operators.profile import dataset_fingerprint, distribution_compare
from keelson.operators.quality import missingness, unknown_keys
from keelson.plans.tracking import RunStore

LARGE = 2 ** 53


def test_large_ids_stay_apart(spark):
    df = spark.createDataFrame([(LARGE,), (LARGE + 1,), (LARGE + 1,)], "id bigint")
    row = missingness(df).first().asDict()
    assert 2 in row.values()
    lookup = spark.createDataFrame([(LARGE,)], "LocationID bigint")
    assert any(abs(v - 2 / 3) < 1e-9 for v in unknown_keys(df, lookup, ["id"]).first().asDict().values() if isinstance(v, float))


def test_digest_sees_a_microsecond(spark):
    digest = lambda t: dataset_fingerprint(
        spark.sql(f"select 'a' month, 'f' source_file, timestamp_ntz'2020-01-01 00:00:00.{t}' at"), "month", "x").first().digest
    assert digest("000001") != digest("000002") and digest("000001") == digest("000001")


def test_side_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "side string, v double")
    rows = [(r.side, r.n, r.nonpos_share) for r in distribution_compare(df, "side", ["v"]).collect()]
    assert rows == [("a", 1, 0.0), ("b", 0, None)]


def test_run_store_under_a_scheme(spark, tmp_path):
    store = RunStore(spark, f"file://{tmp_path}/tracking")
    assert store.runs().count() == 0
    store.record_run("1", "train")
    assert store.runs().count() == 1
