"""Streaming jobs over the trip table and the zone report log.

The table files are read as file streams; checkpoints and sinks live in a
fresh folder under the shared folder of the session unless one is given, so
a restart with the same folder resumes where the last run stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.session import work_dir
from keelson.sources.tables import table_path
from keelson.streaming import trips as streams


def _folders(spark: SparkSession, purpose: str, state_dir: str | None) -> tuple[str, str]:
    root = state_dir or work_dir(spark, purpose)
    return os.path.join(root, "checkpoint"), os.path.join(root, "sink")


def stream_zone_ticks(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pickups per zone and 15-minute tick, counted as a stream in event time."""
    source = table_path(tables_dir, "trips")
    schema = spark.read.parquet(source).schema
    checkpoint, sink = _folders(spark, "zone-ticks", state_dir)
    return streams.zone_tick_counts_stream(spark, source, schema, checkpoint, sink, os.path.join(os.path.dirname(sink), "closed"))


def stream_dedup_reports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The first report per run, zone and tick from the retrying report stream."""
    source = table_path(tables_dir, "zone_reports")
    schema = spark.read.parquet(source).schema
    checkpoint, sink = _folders(spark, "first-reports", state_dir)
    return streams.first_reports_stream(spark, source, schema, checkpoint, sink)


def stream_zone_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-zone state (closed ticks, last decision, label counters) over the report stream."""
    source = table_path(tables_dir, "zone_reports")
    schema = spark.read.parquet(source).schema
    root = state_dir or work_dir(spark, "zone-state")
    return streams.zone_state_stream(spark, source, schema, os.path.join(root, "checkpoint"),
                                     os.path.join(root, "staging"), os.path.join(root, "state"))
