"""Structured Streaming jobs over trip files and the zone report log.

Every stream keeps its progress in a checkpoint folder, so a restarted query
reads only files it has not processed.  Sinks are written per micro-batch
with ``foreachBatch`` into folders partitioned by batch id (a retried batch
overwrites its own partition), and the final table sums up their counts or keeps,
for every key, the row of the latest batch that touched it.  Results therefore equal the batch
forms however the input is cut into micro-batches and however often the query
restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import file_slice, nan_to_null
from keelson.operators.demand import tick_start
from keelson.session import path_exists

PICKUP = "lpep_pickup_datetime"

# Every micro-batch has a fixed cost (planning, state and commit files), so files that wait are taken together up to this size.
BYTES_PER_BATCH = 256 << 20


def _write_batch(batch: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write one micro-batch into its own partition, replacing a partial earlier attempt."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").parquet(path))


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The final table of an upserting sink: for each key, its row from the latest batch."""
    updates = spark.read.parquet(path)
    best = updates.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return updates.join(best, [*keys, "batch_id"]).drop("batch_id")


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file (its folder is the base path).

    Micro-batches are cut by size, or by number of files if ``files_per_batch`` is given.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    local = source[len("file:"):] if source.startswith("file:") else source
    if os.path.isfile(local):
        # A file stream source lists a folder; a one-character glob class makes it list this file.
        return reader.parquet(source[:-1] + "[" + source[-1] + "]")
    return reader.parquet(source)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (the checkpoint records progress)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def zone_tick_counts_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, sink: str,
                            closed: str, start: str = "2020-01-01", end: str = "2020-09-01",
                            files_per_batch: int | None = None) -> DataFrame:
    """Pickups per zone and 15-minute tick, counted incrementally in event time.

    Every micro-batch writes its own counts, and the sum over all of them is the
    result, so no row comes too late.  Rows are filed up to a month after their
    pickup: a tick's month is published in ``closed`` once pickups two months
    newer have arrived, and again if a row for it still comes after that.
    Rows with a pickup outside ``[start, end)`` are clock faults and dropped.
    """
    rows = file_stream(spark, source, schema, files_per_batch)
    ts = F.col(PICKUP)
    kept = rows.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    keyed = kept.select(F.col("PULocationID").alias("zone_id"), tick_start(PICKUP).alias("tick_start"),
                        (F.year(ts) * 12 + F.month(ts)).alias("month"))

    def months(path: str) -> set[int]:
        return {r["month"] for r in spark.read.parquet(path).select("month").distinct().collect()} if path_exists(spark, path) else set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("month", "zone_id", "tick_start").agg(F.count(F.lit(1)).alias("pickups"))
        _write_batch(counts, batch_id, sink, "month")
        seen = months(sink)
        changed = {r["month"] for r in spark.read.parquet(sink).where(F.col("batch_id") == batch_id).select(
            "month").distinct().collect()} if seen else set()
        due = [m for m in seen - (months(closed) - changed) if m <= max(seen) - 2]
        if due:
            totals = spark.read.parquet(sink).where(F.col("month").isin(due)).groupBy("month", "zone_id", "tick_start").agg(
                F.sum("pickups").alias("pickups"))
            (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(closed))

    run_available(keyed.writeStream.foreachBatch(handle), checkpoint)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "zone_id bigint, tick_start timestamp_ntz, pickups bigint")
    return spark.read.parquet(sink).groupBy("zone_id", "tick_start").agg(F.sum("pickups").alias("pickups")).orderBy(
        "zone_id", "tick_start")


def first_reports_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, sink: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """One report per (run, zone, tick): the earliest arrival (ties by smaller id), kept as reports stream in.

    The aggregate state holds the earliest report seen per key, so a later
    retry never replaces it, and the sink keeps one row per key.
    """
    rows = file_stream(spark, source, schema, files_per_batch)
    first = rows.groupBy("run_id", "zone_id", "tick_id").agg(
        F.min_by(F.struct("report_id", "arrived_at", "decision"), F.struct("arrived_at", "report_id")).alias("r"))
    out = first.select("run_id", "zone_id", "tick_id", "r.report_id", "r.arrived_at", "r.decision")
    writer = out.writeStream.outputMode("update").foreachBatch(lambda b, i: _write_batch(b, i, sink))
    run_available(writer, checkpoint)
    return latest_per_key(spark, sink, ["run_id", "zone_id", "tick_id"]).orderBy("run_id", "zone_id", "tick_id")


def monitor_files_stream(spark: SparkSession, source: str, schema: T.StructType, reference: DataFrame,
                         zones: DataFrame, metrics_fn, checkpoint: str, sink: str, reference_label: str = "01") -> DataFrame:
    """Monitor each newly arrived monthly file against a fixed reference, once per file.

    Each micro-batch holds one file; its metrics are written into the sink
    partitioned by batch name with dynamic overwrite, so a retried batch
    replaces its partial output and no (batch, metric) appears twice.
    """
    rows = file_stream(spark, source, schema, 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cur_all = nan_to_null(batch).withColumn("_batch", file_slice("source_file"))
        labels = [r["_batch"] for r in cur_all.select("_batch").distinct().collect()]
        for label in labels:
            if label == reference_label:
                continue
            cur = cur_all.where(F.col("_batch") == label).drop("_batch")
            metrics = metrics_fn(spark, reference, cur, zones).withColumn("batch", F.lit(label))
            (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(sink))

    run_available(rows.writeStream.foreachBatch(handle), checkpoint)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "batch string, metric string, value double")
    read = spark.read.schema("metric string, value double, batch string").parquet(sink)
    return read.select("batch", "metric", "value").orderBy("batch", "metric")


def zone_state_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, staging: str,
                      sink: str, fraction: float = 0.75, timeout_s: float = 2.0, files_per_batch: int | None = None) -> DataFrame:
    """Per-zone state over the report stream, equal to the batch state of the whole log.

    Each micro-batch is first stored in a staging table (its own partition, so
    a retry replaces it).  The runs it touches are then re-labelled from all of
    their staged reports, and their zone state is written to the batch's partition
    of the sink, where the latest batch of a run counts.  Silent zones still get
    their ticks closed, with fallbacks.
    """
    from keelson.operators.demand import final_decisions, label_reports, zone_state

    rows = file_stream(spark, source, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _write_batch(batch, batch_id, staging)
        staged = spark.read.parquet(staging)
        runs = staged.where(F.col("batch_id") == batch_id).select("run_id").distinct()
        reports = staged.join(runs, "run_id", "left_semi").drop("batch_id").dropDuplicates(["report_id"])
        labelled = label_reports(reports, fraction, timeout_s)
        _write_batch(zone_state(labelled, final_decisions(labelled)), batch_id, sink)

    run_available(rows.writeStream.foreachBatch(handle), checkpoint)
    cols = ["run_id", "zone_id", "closed_ticks", "last_tick", "last_decision", "accepted", "duplicates", "late",
            "inactive", "fallbacks", "need_ticks"]
    return latest_per_key(spark, sink, ["run_id"]).select(*cols).orderBy("run_id", "zone_id")
