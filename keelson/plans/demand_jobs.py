"""Zone demand replay jobs: preparation from trips and finalisation from a report log."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import file_slice, slice_filter
from keelson.operators import demand
from keelson.session import work_dir
from keelson.sources.tables import read_table

log = logging.getLogger(__name__)

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def _month_rows(spark: SparkSession, tables_dir: str, reference: str, replay: str):
    trips = read_table(spark, tables_dir, "trips")
    both = trips.where(slice_filter([reference, replay])).withColumn("slice", file_slice("source_file"))
    modes = {r["slice"]: (r["month"], r["strays"]) for r in demand.modal_month(both, PICKUP).collect()}
    if reference not in modes or replay not in modes:
        raise ValueError(f"missing slice: have {sorted(modes)}, need {reference} and {replay}")
    ref_month, rep_month = modes[reference][0], modes[replay][0]
    same_year_next = (ref_month.year == rep_month.year and rep_month.month == ref_month.month + 1)
    if not same_year_next:
        raise ValueError(f"months {ref_month:%Y-%m} and {rep_month:%Y-%m} are not adjacent months of one year")
    for label, (m, strays) in modes.items():
        log.info("slice %s: modal month %s, %d stray rows", label, f"{m:%Y-%m}", strays)
    month_of = F.date_trunc("month", F.col(PICKUP)).cast("timestamp_ntz")
    ref_rows = both.where((F.col("slice") == reference) & (month_of == F.lit(ref_month)))
    rep_rows = both.where((F.col("slice") == replay) & (month_of == F.lit(rep_month)))
    return ref_rows, rep_rows, ref_month, rep_month


def build_replay(spark: SparkSession, tables_dir: str, reference: str = "03", replay: str = "04",
                 n_zones: int = 50, zones: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Active zones (the busiest ones unless given), baseline, the dense replay table, and the replay-month trip rows."""
    ref_rows, rep_rows, ref_month, rep_month = _month_rows(spark, tables_dir, reference, replay)
    # The active zones are a top-n list: n rows, broadcast to the grid joins.
    zones = F.broadcast(demand.busiest_zones(ref_rows, "PULocationID", n_zones)) if zones is None else zones
    ref_ticks = demand.tick_counts(ref_rows, zones, F.lit(ref_month).cast("timestamp_ntz"), PICKUP, "PULocationID")
    baseline = demand.zone_baseline(ref_ticks)
    rep_ticks = demand.with_calendar(
        demand.tick_counts(rep_rows, zones, F.lit(rep_month).cast("timestamp_ntz"), PICKUP, "PULocationID"))
    table = rep_ticks.join(baseline, ["zone_id", "hour_of_day", "day_of_week"], "left").select(
        "zone_id", "tick_start", "hour_of_day", "day_of_week", "pickups", "baseline_mean", "baseline_std")
    return zones, baseline, table, rep_rows


def zone_replay_prepare(spark: SparkSession, tables_dir: str, reference: str = "03", replay: str = "04",
                        n_zones: int = 50, out_dir: str | None = None) -> DataFrame:
    """Validate the months, pick active zones, build baselines and the dense replay table.

    The three assets are written to ``out_dir`` and the replay table is read
    back from there; one window is cross-checked against a direct count.
    """
    zones, baseline, table, rep_rows = build_replay(spark, tables_dir, reference, replay, n_zones)
    target = out_dir or work_dir(spark, "zone-replay")
    zones.write.mode("overwrite").parquet(os.path.join(target, "active_zones"))
    baseline.write.mode("overwrite").parquet(os.path.join(target, "baseline"))
    table.write.mode("overwrite").parquet(os.path.join(target, "replay"))
    written = spark.read.parquet(os.path.join(target, "replay"))
    probe = written.orderBy(F.col("pickups").desc(), "zone_id", "tick_start").limit(1).collect()
    if probe:
        z, t0, n = probe[0]["zone_id"], probe[0]["tick_start"], probe[0]["pickups"]
        direct = rep_rows.where((F.col("PULocationID") == z) & (demand.tick_start(PICKUP) == F.lit(t0))).count()
        if direct != n:
            raise AssertionError(f"replay count {n} differs from the direct count {direct} for zone {z} at {t0}")
    return written


def zone_need_decisions(spark: SparkSession, tables_dir: str, reference: str = "03", replay: str = "04",
                        n_zones: int = 50) -> DataFrame:
    _, _, table, _ = build_replay(spark, tables_dir, reference, replay, n_zones)
    return demand.zone_decisions(table)


def delayed_arrivals(spark: SparkSession, tables_dir: str, reference: str = "03", replay: str = "04",
                     n_zones: int = 50) -> DataFrame:
    """Demand known by each tick's end (trips surface at dropoff) against final demand, and the
    decisions that change."""
    _, _, table, rep_rows = build_replay(spark, tables_dir, reference, replay, n_zones)
    known_at = F.when(F.col(DROPOFF).isNull(), F.lit(None)).when(
        F.col(DROPOFF) < F.col(PICKUP), F.col(PICKUP)).otherwise(F.col(DROPOFF))
    tick = demand.tick_start(PICKUP)
    end = tick + F.expr(f"INTERVAL {demand.TICK_MINUTES} MINUTES")
    known = rep_rows.where(known_at.isNotNull() & (known_at <= end)).groupBy(
        F.col("PULocationID").alias("zone_id"), tick.alias("tick_start")).agg(F.count(F.lit(1)).alias("known_pickups"))
    t = table.join(known, ["zone_id", "tick_start"], "left").withColumn(
        "known_pickups", F.coalesce("known_pickups", F.lit(0)).cast("bigint"))
    t = t.withColumn("_known_mean", demand.recent_mean("known_pickups")).withColumn(
        "_final_mean", demand.recent_mean("pickups"))
    kd = demand.need_decision(F.col("_known_mean"), F.col("baseline_mean"))
    fd = demand.need_decision(F.col("_final_mean"), F.col("baseline_mean"))
    return t.select("zone_id", "tick_start", "known_pickups", F.col("pickups").alias("final_pickups"),
                    kd.alias("known_decision"), fd.alias("final_decision"), (kd != fd).alias("changed"))


def labelled_reports(spark: SparkSession, tables_dir: str, fraction: float = 0.75, timeout_s: float = 2.0) -> DataFrame:
    return demand.label_reports(read_table(spark, tables_dir, "zone_reports"), fraction, timeout_s)


def zone_replay_finalize(spark: SparkSession, tables_dir: str, fraction: float = 0.75, timeout_s: float = 2.0,
                         out_dir: str | None = None) -> DataFrame:
    """Final decision per run, zone and tick; labelled reports and decisions are written per run."""
    target = out_dir or work_dir(spark, "zone-decisions")
    labelled = labelled_reports(spark, tables_dir, fraction, timeout_s).select(
        "report_id", "run_id", "policy", "zone_id", "tick_id", "decision", "label")
    labelled.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(target, "labels"))
    decisions = demand.final_decisions(spark.read.schema(labelled.schema).parquet(os.path.join(target, "labels")))
    decisions.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(target, "decisions"))
    written = spark.read.schema(decisions.schema).parquet(os.path.join(target, "decisions"))
    return written.select(*decisions.columns).orderBy("run_id", "zone_id", "tick_id")


def audit_replay_decisions(spark: SparkSession, tables_dir: str, reference: str = "04", replay: str = "05",
                           first_tick: str = "2020-04-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """How often NEED and OK were right about the next tick's demand, for reported and for fallback decisions.

    Ticks are numbered from ``first_tick``.  A tick is busy if its pickups exceed
    the need factor times the zone's baseline; ticks outside the replay month are left out.
    """
    decisions = zone_replay_finalize(spark, tables_dir, out_dir=out_dir)
    table = build_replay(spark, tables_dir, reference, replay, zones=decisions.select("zone_id").distinct())[2]
    minutes = (F.col("tick_id") + 1) * demand.TICK_MINUTES
    next_tick = F.timestamp_add("MINUTE", minutes.cast("int"), F.lit(first_tick).cast("timestamp_ntz"))
    policies = read_table(spark, tables_dir, "zone_reports").groupBy("run_id").agg(F.min("policy").alias("policy"))
    judged = decisions.withColumn("tick_start", next_tick).join(table, ["zone_id", "tick_start"]).select(
        "run_id", "used_fallback", (F.col("decision") == "NEED").alias("need"),
        (F.col("pickups") > demand.NEED_FACTOR * F.col("baseline_mean")).alias("busy"))
    return judged.groupBy("run_id", "used_fallback").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if("need").alias("needs"), F.count_if("busy").alias("busy"),
        F.count_if(F.col("need") & F.col("busy")).alias("hits"), F.avg((F.col("need") == F.col("busy")).cast("double")).alias("accuracy")).join(
        policies, "run_id").select("run_id", "used_fallback", "policy", "decisions", "needs", "busy", "hits", "accuracy").orderBy("run_id", "used_fallback")


def compare_tick_policies(spark: SparkSession, tables_dir: str, fraction: float = 0.75, timeout_s: float = 2.0,
                          out_dir: str | None = None) -> DataFrame:
    """Every run's report log judged under both closing policies: latency, fallbacks, labels and changed decisions."""
    reports, target = read_table(spark, tables_dir, "zone_reports"), out_dir or work_dir(spark, "tick-policies")
    judged = []
    for policy in ("blocking", "async"):
        path = os.path.join(target, policy)
        demand.label_reports(reports.withColumn("policy", F.lit(policy)), fraction, timeout_s).write.parquet(os.path.join(path, "labels"))
        labelled = spark.read.parquet(os.path.join(path, "labels"))
        demand.final_decisions(labelled).write.parquet(os.path.join(path, "decisions"))
        judged.append((demand.tick_metrics(labelled, fraction), spark.read.parquet(os.path.join(path, "decisions"))))
    (blocking, own), (partial, other) = judged
    ticks = blocking.unionByName(partial).groupBy("run_id", "policy").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg("tick_latency_s").alias("mean_tick_latency_s"), F.max("tick_latency_s").alias("max_tick_latency_s"),
        *[F.sum(c).alias(c) for c in ("fallbacks", "late", "duplicates")])
    pairs = own.join(other.withColumnRenamed("decision", "_other"), ["run_id", "zone_id", "tick_id"])
    changed = pairs.groupBy("run_id").agg(F.count_if(F.col("decision") != F.col("_other")).alias("changed_decisions"))
    return ticks.join(changed, "run_id").orderBy("run_id", "policy")


def zone_replay_metrics(spark: SparkSession, tables_dir: str, fraction: float = 0.75, timeout_s: float = 2.0,
                        out_dir: str | None = None) -> DataFrame:
    """Metrics per run and tick; they are written, and so are each run's ``totals``."""
    target = out_dir or work_dir(spark, "replay-metrics")
    demand.tick_metrics(labelled_reports(spark, tables_dir, fraction, timeout_s), fraction).write.parquet(os.path.join(target, "ticks"))
    metrics = spark.read.parquet(os.path.join(target, "ticks"))
    run_totals(metrics).write.parquet(os.path.join(target, "totals"))
    return metrics.orderBy("run_id", "tick_id")


def run_totals(metrics: DataFrame) -> DataFrame:
    """Per run: ticks, completed ticks, fallbacks, late and duplicate reports."""
    return metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if("completed").alias("completed_ticks"),
        F.sum("fallbacks").alias("fallbacks"), F.sum("late").alias("late"), F.sum("duplicates").alias("duplicates"))


def repeat_stragglers(spark: SparkSession, tables_dir: str, fraction: float = 0.75, timeout_s: float = 2.0) -> DataFrame:
    return demand.repeat_stragglers(labelled_reports(spark, tables_dir, fraction, timeout_s))


def zone_state(spark: SparkSession, tables_dir: str, fraction: float = 0.75, timeout_s: float = 2.0) -> DataFrame:
    """Batch form of the per-zone state over the whole report log."""
    labelled = labelled_reports(spark, tables_dir, fraction, timeout_s)
    return demand.zone_state(labelled, demand.final_decisions(labelled))
