"""Profiling, feature, text, telemetry, split and experiment jobs over a folder of tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import file_slice
from keelson.functions.ordering import global_rank
from keelson.operators import experiments, features, profile, splits, telemetry, text
from keelson.plans.taxi_checks import CURRENT_MONTH, REFERENCE_MONTH, month, trips
from keelson.session import work_dir
from keelson.sources.corpus import documents_from_lines, require_documents
from keelson.sources.sinks import write_shards
from keelson.sources.tables import read_table, scan_shards
from keelson.functions.columns import numeric_columns

POINT_FEATURES = ("x0", "x1", "x2", "x3", "x4", "x5")


def _slices(df: DataFrame) -> DataFrame:
    return df.withColumn("slice", file_slice("source_file"))


def _slice_labels(df: DataFrame) -> list[str]:
    """Distinct slice labels present (one per monthly file, a handful of rows)."""
    return sorted(r["slice"] for r in _slices(df).select("slice").distinct().collect())


# ---- trip profiles ------------------------------------------------------------------------------------------

def value_counts(spark: SparkSession, tables_dir: str, col: str = "payment_type") -> DataFrame:
    return profile.value_counts(_slices(trips(spark, tables_dir)), "slice", col).orderBy("slice", "value")


def describe_columns(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH) -> DataFrame:
    df = month(spark, tables_dir, reference)
    return profile.describe_columns(df, numeric_columns(df, exclude=("trip_id",)))


def fare_histogram(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH, bins: int = 60) -> DataFrame:
    return profile.clipped_histogram(month(spark, tables_dir, reference), "fare_amount", bins)


def tip_by_group(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH) -> DataFrame:
    return profile.target_by_group(month(spark, tables_dir, reference), "payment_type", "tip_amount")


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.monthly_totals(_slices(trips(spark, tables_dir)))


def daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.daily_profile(_slices(trips(spark, tables_dir)))


def target_correlation(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH) -> DataFrame:
    card = month(spark, tables_dir, reference).where(F.col("payment_type") == 1)
    cols = numeric_columns(card, exclude=("trip_id", "tip_amount"))
    return profile.target_correlation(card, "tip_amount", cols)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(read_table(spark, tables_dir, "points"), [*POINT_FEATURES, "y", "target"])


def clip_log_features(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH) -> DataFrame:
    return profile.clip_log(month(spark, tables_dir, reference), "trip_id", ["fare_amount", "trip_distance", "tip_amount"])


def distribution_compare(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                         current: str = CURRENT_MONTH) -> DataFrame:
    ref = month(spark, tables_dir, reference).where(F.col("payment_type") == 1).withColumn("side", F.lit("ref"))
    cur = month(spark, tables_dir, current).where(F.col("payment_type") == 1).withColumn("side", F.lit("cur"))
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    return profile.distribution_compare(ref.unionByName(cur), "side", cols)


def approx_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_profile(trips(spark, tables_dir))


def dominant_period(spark: SparkSession, tables_dir: str, min_rides: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Busy months of the most frequent pickup year; their trips are written to ``trips``."""
    t, target = trips(spark, tables_dir), out_dir or work_dir(spark, "dominant-period")
    profile.dominant_period(t, min_rides=min_rides).write.parquet(os.path.join(target, "months"))
    months = spark.read.parquet(os.path.join(target, "months"))
    profile.rows_in_periods(t, months).write.parquet(os.path.join(target, "trips"))
    return months.orderBy("year", "month")


def zone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return profile.zone_activity(t, read_table(spark, tables_dir, "zones"), _slice_labels(t))


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dataset_fingerprint(_slices(trips(spark, tables_dir)), "slice", "trips_2020-")


# ---- features -----------------------------------------------------------------------------------------------

def one_hot_zones(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                  current: str = CURRENT_MONTH) -> DataFrame:
    return features.one_hot_index(month(spark, tables_dir, reference), month(spark, tables_dir, current),
                                  "PULocationID", "trip_id")


def target_encode_zones(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                        current: str = CURRENT_MONTH, m: float = 10.0) -> DataFrame:
    ref = month(spark, tables_dir, reference).where(F.col("payment_type") == 1)
    return features.target_encode(ref, month(spark, tables_dir, current), "PULocationID",
                                  F.coalesce(F.col("tip_amount"), F.lit(0.0)), m)


def inject_trip_faults(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH, seed: int = 0,
                       severity: str = "medium", out_dir: str | None = None) -> DataFrame:
    """Fault a slice reproducibly, write the whole faulted slice, and return the touched columns."""
    faulted = features.inject_faults(month(spark, tables_dir, current), seed, severity)
    target = out_dir or work_dir(spark, "faulted")
    faulted.write.mode("overwrite").parquet(target)
    cols = ["trip_id", "trip_distance", "fare_amount", "payment_type", "tip_amount",
            "lpep_pickup_datetime", "lpep_dropoff_datetime"]
    return spark.read.parquet(target).select(*[c for c in cols if c in faulted.columns])


def inject_point_noise(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return features.inject_noise(read_table(spark, tables_dir, "points"), list(POINT_FEATURES), seed=seed)


def cutoff_clean(spark: SparkSession, tables_dir: str, cutoff: float = 10.0) -> DataFrame:
    return features.cutoff_clean(read_table(spark, tables_dir, "points"), POINT_FEATURES, cutoff)


def melt_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = read_table(spark, tables_dir, "points")
    z = features.standardize(points, features.fit_scaler(points, POINT_FEATURES), POINT_FEATURES)
    return features.melt(z, ["point_id", "y"], POINT_FEATURES, "feature", "z")


def enrich_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.enrich_events(read_table(spark, tables_dir, "telemetry"))


# ---- corpus -------------------------------------------------------------------------------------------------

def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus table: lines with a non-whitespace character, with their tokens."""
    return require_documents(documents_from_lines(read_table(spark, tables_dir, "seed_docs"), "text"))


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, top_k: int = 12) -> DataFrame:
    """Ranked word counts; a JSON summary (documents, tokens, distinct words, top words) is written."""
    docs = corpus(spark, tables_dir)
    counts = text.ranked_word_counts(docs)
    summary = text.corpus_summary(docs, counts, top_k)
    target = out_dir or work_dir(spark, "word-count")
    row = spark.createDataFrame([(json.dumps(summary, ensure_ascii=False),)], "value string")
    row.coalesce(1).write.mode("overwrite").text(os.path.join(target, "summary"))
    return counts


def word_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_buckets(corpus(spark, tables_dir))


def chunk_token_stats(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    docs = global_rank(corpus(spark, tables_dir), [F.col("source"), F.col("line_no"), F.col("doc_id")], "_pos1")
    return text.chunk_token_stats(docs.withColumn("_pos", F.col("_pos1") - 1), "_pos", k)


# ---- telemetry ----------------------------------------------------------------------------------------------

def telemetry_region_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             num_shards: int = 8) -> DataFrame:
    """Write telemetry as contiguous shards in event-time order, then summarise per region from the shards.

    Rows and bytes of every shard are written to ``shard_report``.
    """
    events = read_table(spark, tables_dir, "telemetry")
    target = out_dir or work_dir(spark, "telemetry-shards")
    shards = os.path.join(target, "shards")
    write_shards(events, shards, ["event_ts", "event_id"], F.unix_micros(F.col("event_ts").cast("timestamp")),
                 num_shards).write.parquet(os.path.join(target, "shard_report"))
    return telemetry.group_summary(spark.read.parquet(shards).drop("shard"))


def ordered_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None, num_shards: int = 8) -> DataFrame:
    """The event log in time order, read from shards without the payload.

    Rows and bytes of every shard are written to ``shard_report``.
    """
    target = out_dir or work_dir(spark, "event-log")
    shards = os.path.join(target, "shards")
    write_shards(read_table(spark, tables_dir, "telemetry"), shards, ["event_ts", "event_id"],
                 F.unix_micros(F.col("event_ts").cast("timestamp")), num_shards)
    scan_shards(spark, shards).write.parquet(os.path.join(target, "shard_report"))
    events = spark.read.parquet(shards).drop("shard", "payload_blob")
    return global_rank(events, [F.col("event_ts"), F.col("event_id")], "position").select("position", *events.columns)


def study_parameter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each tuning parameter moves the trials' scores, per study."""
    return experiments.parameter_effects(read_table(spark, tables_dir, "trial_reports"))


def slowest_events(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return telemetry.slowest(read_table(spark, tables_dir, "telemetry"), k)


# ---- splits -------------------------------------------------------------------------------------------------

def random_split(spark: SparkSession, tables_dir: str, seed: int = 0, test_size: float = 0.2) -> DataFrame:
    return splits.random_split(read_table(spark, tables_dir, "points"), "point_id", seed, test_size).select(
        "point_id", "split")


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return splits.stratified_split(read_table(spark, tables_dir, "points"), "point_id", "y", seed).select(
        "point_id", "y", "split")


def stratified_kfold(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    return splits.stratified_kfold(read_table(spark, tables_dir, "points"), "point_id", "y", k, seed).select(
        "point_id", "y", "fold")


def temporal_split(spark: SparkSession, tables_dir: str, train: str = "01", test: str = "04") -> DataFrame:
    return splits.temporal_split(trips(spark, tables_dir), train, test).select("trip_id", "split")


def training_window_rows(spark: SparkSession, tables_dir: str, as_of: str = "04", n_slices: int | None = 2) -> DataFrame:
    """The full trip rows of the window."""
    return splits.training_window(trips(spark, tables_dir), as_of, n_slices)


def training_window(spark: SparkSession, tables_dir: str, as_of: str = "04", n_slices: int | None = 2) -> DataFrame:
    return training_window_rows(spark, tables_dir, as_of, n_slices).select("trip_id", "slice")


def shard_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.shard_batches(read_table(spark, tables_dir, "points"), "point_id").orderBy("epoch", "shard", "position")


def sample_minibatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.sample_minibatch(read_table(spark, tables_dir, "points"), "point_id")


# ---- experiments --------------------------------------------------------------------------------------------

def trial_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.trial_leaderboard(read_table(spark, tables_dir, "trial_curves"))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.learning_curve(read_table(spark, tables_dir, "trial_curves"))


def median_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.median_prune(read_table(spark, tables_dir, "trial_curves"))


def report_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.report_dedup(read_table(spark, tables_dir, "trial_reports"))


def latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.latest_model(read_table(spark, tables_dir, "runs"))


def degradation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.degradation(read_table(spark, tables_dir, "runs"))


def alias_as_of(spark: SparkSession, tables_dir: str, model_name: str = "taxi_tip_000_0",
                alias: str = "champion") -> DataFrame:
    return experiments.alias_as_of(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "alias_log"),
                                   model_name, alias)
