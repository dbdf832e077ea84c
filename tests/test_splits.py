import math
import re

from pyspark.sql import functions as F

from keelson.operators import splits
from keelson.sources.tables import read_table


def test_random_split_is_exact_and_layout_independent(spark, sf):
    pts = read_table(spark, sf, "points")
    n = pts.count()
    a = {r["point_id"]: r["split"] for r in splits.random_split(pts, "point_id").collect()}
    b = {r["point_id"]: r["split"] for r in splits.random_split(pts.repartition(7), "point_id").collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * n)


def test_stratified_split_counts_per_class(spark, sf):
    pts = read_table(spark, sf, "points")
    out = splits.stratified_split(pts, "point_id", "y").groupBy("y", "split").count().collect()
    sizes = {r["y"]: 0 for r in out}
    for r in out:
        sizes[r["y"]] += r["count"]
    for y, n in sizes.items():
        t = math.floor(0.2 * n + 0.5)
        v = math.floor(0.25 * (n - t) + 0.5)
        got = {r["split"]: r["count"] for r in out if r["y"] == y}
        assert got.get("test", 0) == t and got.get("valid", 0) == v and got.get("train", 0) == n - t - v


def test_kfold_balanced(spark, sf):
    pts = read_table(spark, sf, "points")
    per = splits.stratified_kfold(pts, "point_id", "y", 3).groupBy("y", "fold").count().collect()
    for y in {r["y"] for r in per}:
        counts = [r["count"] for r in per if r["y"] == y]
        assert max(counts) - min(counts) <= 1


def test_shard_batches_disjoint_equal(spark, sf):
    pts = read_table(spark, sf, "points")
    out = splits.shard_batches(pts, "point_id", replicas=2, batch_size=32)
    per = out.groupBy("epoch", "shard").agg(F.count("*").alias("n"), F.count_distinct("point_id").alias("d")).collect()
    for e in {r["epoch"] for r in per}:
        rows = [r for r in per if r["epoch"] == e]
        assert len({r["n"] for r in rows}) == 1 and all(r["n"] == r["d"] for r in rows)
        assert rows[0]["n"] % 32 == 0


def test_month_filters_reach_the_scan(spark, sf, capsys):
    trips = read_table(spark, sf, "trips")
    for rows in (splits.temporal_split(trips, "01", "04"), splits.training_window(trips, "04", 2)):
        rows.explain("formatted")
        pushed = re.search(r"PushedFilters: .*", capsys.readouterr().out)[0]
        assert "StringEndsWith(source_file,04.parquet)" in pushed
