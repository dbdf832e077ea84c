"""Training-run log and profiler-trace jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import traces
from keelson.session import work_dir
from keelson.sources.tables import read_table


def ddp_throughput_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.throughput_summary(read_table(spark, tables_dir, "rank_logs"))


def sweep_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.sweep_ranking(traces.throughput_summary(read_table(spark, tables_dir, "rank_logs")))


def span_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.span_breakdown(read_table(spark, tables_dir, "spans"))


def stream_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.stream_utilisation(read_table(spark, tables_dir, "spans"))


def interval_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.interval_overlap(read_table(spark, tables_dir, "spans"))


def memory_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.memory_timeline(read_table(spark, tables_dir, "spans"))


def diagnose_training_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each rank's bottleneck beside its run's throughput; a summary line per run is written to ``summaries``."""
    speed = traces.throughput_summary(read_table(spark, tables_dir, "rank_logs")).select(F.col("run").alias("run_id"), "images_per_s")
    target = out_dir or work_dir(spark, "run-diagnosis")
    traces.step_time_shares(read_table(spark, tables_dir, "spans")).join(speed, "run_id", "left").write.parquet(os.path.join(target, "ranks"))
    ranks = spark.read.parquet(os.path.join(target, "ranks"))
    share = F.coalesce(*[F.when(F.col("bottleneck") == k, F.col(f"{k}_share")) for k in traces.BOTTLENECKS])
    line = F.format_string("rank %d: %s %.0f%% of %.1f ms", "rank", "bottleneck", 100 * share, F.col("step_us") / 1000)
    # One line per rank of a run.
    summaries = ranks.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("ranks"), F.max("images_per_s").alias("speed"))
    summaries.select("run_id", F.concat_ws("; ", F.col("ranks.line"), F.format_string("%.1f images per second", "speed")).alias("summary")).write.parquet(
        os.path.join(target, "summaries"))
    return ranks.orderBy("run_id", "rank")
