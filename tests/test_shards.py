"""Contiguous shards: how rows are dealt over files and tasks."""

from pyspark.sql import functions as F

from keelson.sources import sinks


def shuffled(spark, rows):
    return spark.range(rows).select((F.col("id") * 37 % rows).alias("at"), F.lit("x").alias("payload"))


def test_long_shards_have_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    report = sinks.write_shards(shuffled(spark, 100), str(tmp_path / "shards"), ["at"], F.col("at"), 4).collect()
    assert [(r.shard, r.files, r.rows) for r in report] == [(s, 3, 25) for s in range(4)] and all(r.bytes > 0 for r in report)
    files = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard", F.input_file_name().alias("file")).agg(F.sort_array(F.collect_list("at")).alias("at")).collect()
    assert sorted((r.shard, r["at"]) for r in files) == [(s, list(range(25 * s + a, 25 * s + b))) for s in range(4) for a, b in ((0, 10), (10, 20), (20, 25))]


def test_positions_come_from_small_ranges(spark, monkeypatch):
    """Each range is numbered on its own, in as many tasks as there are ranges."""
    monkeypatch.setattr(sinks, "ROWS_PER_RANGE", 10)
    monkeypatch.setattr(sinks, "MIN_RANGES", 2)
    ranked = sinks.global_order_rank(shuffled(spark, 500), ["at"], F.col("at"), n_rows=500)
    assert ranked.where("_pos != at").count() == 0 and ranked.count() == 500
    assert ranked.rdd.getNumPartitions() == 50
