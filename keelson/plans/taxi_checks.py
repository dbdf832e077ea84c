"""Integrity and drift jobs over a folder of trip tables.

Each job takes the session and the folder holding ``trips.parquet`` and
``zones.parquet``, picks the monthly slices it needs with a predicate that
reaches the Parquet scan, and returns the result DataFrame.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import drift, quality
from keelson.session import work_dir
from keelson.sources.sinks import write_table
from keelson.sources.tables import DEFAULT_MONTHS, load_slices, read_table, trip_slice
from keelson.sources.zones import zone_dimension

log = logging.getLogger(__name__)

REFERENCE_MONTH = "01"
CURRENT_MONTH = "04"
PSI_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "payment_type", "RatecodeID",
               "PULocationID", "DOLocationID", "tip_amount", "total_amount")
CATEGORY_COLUMNS = ("store_and_fwd_flag", "payment_type", "RatecodeID", "trip_type")
UNSEEN_COLUMNS = ("payment_type", "RatecodeID", "trip_type", "store_and_fwd_flag", "PULocationID", "DOLocationID")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def month(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return trip_slice(trips(spark, tables_dir), label)


def load_trip_slices(spark: SparkSession, tables_dir: str, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Trip rows of the requested monthly files, labelled with their month."""
    return load_slices(trips(spark, tables_dir), months)


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension: id, zone name and borough, one row per distinct entry."""
    return zone_dimension(read_table(spark, tables_dir, "zones"))


def schema_check(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.schema_check(month(spark, tables_dir, current))


def missingness_profile(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.missingness(month(spark, tables_dir, current))


def duplicate_rows(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.duplicate_rows(month(spark, tables_dir, current))


def range_check(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.range_check(month(spark, tables_dir, current))


def domain_check(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.domain_check(month(spark, tables_dir, current))


def duration_check(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.duration_check(month(spark, tables_dir, current))


def negative_values(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.negative_values(month(spark, tables_dir, current))


def constant_columns(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.constant_columns(month(spark, tables_dir, current))


def unknown_zone_keys(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH) -> DataFrame:
    return quality.unknown_keys(month(spark, tables_dir, current), read_table(spark, tables_dir, "zones"))


def integrity_report(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH,
                     out_dir: str | None = None) -> DataFrame:
    """All integrity checks of one slice as a metric table; each detail table is written as JSON.

    The metrics are summarised from the written detail tables, so the slice
    is scanned once per check (for the write) and not again for the summary.
    """
    return quality.summarize_integrity(write_checks(
        month(spark, tables_dir, current), read_table(spark, tables_dir, "zones"), out_dir or work_dir(spark, "integrity")))


def write_checks(trips: DataFrame, zones: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write the detail table of every integrity check as JSON; returns them as read back."""
    written = {}
    for name, table in quality.integrity_tables(trips, zones).items():
        write_table(table.coalesce(1), os.path.join(path, name), "json")
        written[name] = trips.sparkSession.read.schema(table.schema).json(os.path.join(path, name))
    return written


def hard_gate(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH, tolerance: float = 0.01,
              out_dir: str | None = None) -> DataFrame:
    """Accept or reject one batch, with the sorted names of the rules that fired; the decision is recorded in ``decision``."""
    decision = quality.hard_gate(month(spark, tables_dir, current), current, tolerance=tolerance)
    path = os.path.join(out_dir or work_dir(spark, "gate"), "decision")
    write_table(decision, path, "json")
    return spark.read.schema(decision.schema).json(path)


def missingness_spike(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                      current: str = CURRENT_MONTH, threshold: float = 0.01) -> DataFrame:
    """Columns whose missing rate rose against the reference; warnings are logged, never raised."""
    out = quality.missingness_spike(month(spark, tables_dir, reference), month(spark, tables_dir, current), threshold)
    for row in out.where("warn").select("column", "increase").collect():
        log.warning("missing rate of %s rose by %.4f against the reference", row["column"], row["increase"])
    return out


def unseen_categories(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                      current: str = CURRENT_MONTH) -> DataFrame:
    """Current category values never seen in the reference month; one warning per affected column."""
    out = quality.unseen_categories(month(spark, tables_dir, reference), month(spark, tables_dir, current),
                                    UNSEEN_COLUMNS)
    for row in out.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect():
        log.warning("%s has %d value(s) unseen in the reference", row["column"], row["n"])
    return out


def psi_numeric(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                current: str = CURRENT_MONTH, bins: int = 10) -> DataFrame:
    return drift.psi_numeric(month(spark, tables_dir, reference), month(spark, tables_dir, current), PSI_COLUMNS, bins)


def psi_numeric_approx(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                       current: str = CURRENT_MONTH, bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """PSI with ``percentile_approx`` edges (rank error about n / accuracy) for very large slices."""
    return drift.psi_numeric(month(spark, tables_dir, reference), month(spark, tables_dir, current), PSI_COLUMNS, bins,
                             approx_accuracy=accuracy)


def js_divergence(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                  current: str = CURRENT_MONTH) -> DataFrame:
    return drift.js_divergence(month(spark, tables_dir, reference), month(spark, tables_dir, current), CATEGORY_COLUMNS)


def drift_report(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH, current: str = CURRENT_MONTH,
                 out_dir: str | None = None) -> DataFrame:
    """Per-feature drift table, written as JSON and read back, so it is computed once."""
    report = drift.drift_report(month(spark, tables_dir, reference), month(spark, tables_dir, current),
                                PSI_COLUMNS, CATEGORY_COLUMNS)
    target = out_dir or work_dir(spark, "drift")
    write_table(report.coalesce(1), target, "json")
    return spark.read.schema(report.schema).json(target)


def drift_summary(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                  current: str = CURRENT_MONTH) -> DataFrame:
    report = drift.drift_report(month(spark, tables_dir, reference), month(spark, tables_dir, current),
                                PSI_COLUMNS, CATEGORY_COLUMNS)
    return drift.drift_summary(report)
