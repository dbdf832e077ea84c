"""Writers: contiguous shards, report tables, partitioned outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.tables import scan_shards

# Rows per range when ranking in sort order, and the bounds on the range count.
ROWS_PER_RANGE = 50_000
MIN_RANGES, MAX_RANGES = 64, 8192
# A task sorts and writes so many rows of a shard; a longer shard has several files.
ROWS_PER_FILE = 100_000


def global_order_rank(df: DataFrame, order_cols: Sequence[str], numeric_key: Column, rank_col: str = "_pos",
                      n_rows: int | None = None) -> DataFrame:
    """Exact 0-based position of every row in ``order_cols`` order, computed in parallel.

    ``numeric_key`` must be non-decreasing in that order.  Approximate quantiles
    of the key cut it into balanced ranges; rows are
    counted per range, the counts become offsets, and each row is numbered only
    inside its range.  The driver sees the range boundaries only; the number
    of ranges grows with ``n_rows`` so a range stays near ``ROWS_PER_RANGE``.
    """
    keyed = df.withColumn("_order_key", numeric_key.cast("double"))
    ranges = MIN_RANGES if n_rows is None else min(MAX_RANGES, max(MIN_RANGES, n_rows // ROWS_PER_RANGE))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = keyed.agg(F.percentile_approx("_order_key", probs, 10000).alias("q")).collect()[0]["q"] or []
    splits = [float("-inf")] + sorted({c for c in cuts if c is not None}) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_order_key", outputCol="_range", handleInvalid="keep").transform(keyed)
    bucketed = bucketed.withColumn("_range", F.col("_range").cast("int"))
    counts = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by MAX_RANGES, so it is broadcast.
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    joined = bucketed.join(F.broadcast(offsets), "_range")
    if ranges > MIN_RANGES:  # as many tasks as ranges, so that a task does not grow with the input
        joined = joined.repartition(ranges, "_range")
    w_in = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    ranked = joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(w_in) - 1).cast("bigint"))
    return ranked.drop("_order_key", "_range", "_offset")


def write_shards(df: DataFrame, out_dir: str, order_cols: Sequence[str], numeric_key: Column,
                 num_shards: int = 8) -> DataFrame:
    """Write ``num_shards`` contiguous Parquet shards of at most ``ceil(n / num_shards)`` rows.

    Shard ``s`` holds positions ``[s * m, (s + 1) * m)`` of the sort order, so no
    shard is empty when ``n >= num_shards``.  It is the folder ``shard=s``, whose
    files are contiguous and sorted too, each written by one task.  Returns files, rows and bytes per shard.
    """
    n = df.count()
    per = max(1, -(-n // num_shards))
    files = -(-per // ROWS_PER_FILE)
    ranked = global_order_rank(df, order_cols, numeric_key, n_rows=n)
    sharded = ranked.withColumn("shard", F.floor(F.col("_pos") / per).cast("int"))
    part = F.col("shard") * files + F.floor(F.col("_pos") % per / ROWS_PER_FILE)
    (
        sharded.repartitionById(num_shards * files, part.cast("int"))
        .drop("_pos")
        .sortWithinPartitions("shard", *order_cols)
        .write.mode("overwrite")
        .partitionBy("shard")
        .parquet(out_dir)
    )
    return scan_shards(df.sparkSession, out_dir)


def write_table(df: DataFrame, path: str, fmt: str = "json", partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Persist a result table as JSON, CSV or Parquet.

    With ``partition_by`` the write replaces only the partitions present in
    ``df`` (dynamic overwrite), so a retried batch replaces its own output.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
