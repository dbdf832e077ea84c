"""Per-zone demand in 15-minute ticks and the replay of per-zone decisions.

Batch forms: tick counts on a dense zone x tick grid, baselines per zone, hour
and weekday, NEED/OK decisions from a sliding mean, delayed visibility, and
the closing of ticks from a log of zone reports under partial readiness with
fallback decisions for silent zones.  Grids are generated by exploding a tick
sequence on each zone row, never by joining all zones with all ticks.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.asof import carry_forward

TICK_MINUTES = 15
NEED_FACTOR = 1.5
RECENT_TICKS = 4


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a naive timestamp (read as UTC wall-clock time)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us).cast("timestamp_ntz")


def tick_start(ts: str | Column, minutes: int = TICK_MINUTES) -> Column:
    """Start of the ``minutes`` window (aligned to the hour) holding ``ts``."""
    width = minutes * 60_000_000
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(width)))


def modal_month(df: DataFrame, ts: str, by: str = "slice") -> DataFrame:
    """Per slice: its modal pickup month (ties to the earlier month) and the number of stray rows."""
    per = df.where(F.col(ts).isNotNull()).groupBy(by, F.date_trunc("month", F.col(ts)).cast("timestamp_ntz").alias("m")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(by).agg(
        F.min_by("m", F.struct(-F.col("n"), F.col("m"))).alias("month"),
        (F.sum("n") - F.max("n")).alias("strays"),
    )


def busiest_zones(df: DataFrame, zone: str, n: int) -> DataFrame:
    """The ``n`` zones with the most rows, ties by smaller zone id (a top-k, not a full sort)."""
    counts = df.groupBy(F.col(zone).alias("zone_id")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("zone_id").asc()).limit(n).select("zone_id")


def month_ticks(zones: DataFrame, month_start: Column, minutes: int = TICK_MINUTES) -> DataFrame:
    """Every tick of the month starting at ``month_start`` for each zone row."""
    end = F.add_months(month_start, 1).cast("timestamp_ntz") - F.expr(f"INTERVAL {minutes} MINUTES")
    return zones.withColumn("tick_start", F.explode(F.sequence(month_start, end, F.expr(f"INTERVAL {minutes} MINUTES"))))


def tick_counts(rows: DataFrame, zones: DataFrame, month_start: Column, ts: str, zone: str,
                minutes: int = TICK_MINUTES) -> DataFrame:
    """Dense ``zone_id, tick_start, pickups`` for the zones over one month, zero when empty."""
    counts = rows.where(F.col(zone).isNotNull()).groupBy(
        F.col(zone).alias("zone_id"), tick_start(ts, minutes).alias("tick_start")).agg(
        F.count(F.lit(1)).alias("pickups"))
    grid = month_ticks(zones, month_start, minutes)
    return grid.join(counts, ["zone_id", "tick_start"], "left").withColumn(
        "pickups", F.coalesce("pickups", F.lit(0)).cast("bigint"))


def with_calendar(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("hour_of_day", F.hour("tick_start").cast("int")).withColumn(
        "day_of_week", F.weekday("tick_start").cast("int"))


def zone_baseline(ref_ticks: DataFrame) -> DataFrame:
    """Mean and population deviation of tick counts per zone, hour of day and weekday (Monday = 0)."""
    return with_calendar(ref_ticks).groupBy("zone_id", "hour_of_day", "day_of_week").agg(
        F.avg("pickups").alias("baseline_mean"), F.stddev_pop("pickups").alias("baseline_std"))


def need_decision(recent_mean: Column, baseline_mean: Column, factor: float = NEED_FACTOR) -> Column:
    """'NEED' when recent demand exceeds ``factor`` times the baseline, else 'OK'."""
    return F.when(recent_mean > F.lit(factor) * baseline_mean, "NEED").otherwise("OK")


def recent_mean(col: str, order: str = "tick_start", key: str = "zone_id", n: int = RECENT_TICKS) -> Column:
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(n - 1), 0)
    return F.avg(col).over(w)


def zone_decisions(replay: DataFrame) -> DataFrame:
    """Per zone and tick: mean pickups over the last four ticks and the decision for the next tick."""
    out = replay.withColumn("recent_mean", recent_mean("pickups"))
    return out.select("zone_id", "tick_start", "recent_mean", "baseline_mean",
                      need_decision(F.col("recent_mean"), F.col("baseline_mean")).alias("decision"))


# ---- replay of zone reports -------------------------------------------------------------------------------

def _fraction(policy: Column, fraction: float) -> Column:
    return F.when(policy == "blocking", F.lit(1.0)).otherwise(F.lit(float(fraction)))


def label_reports(reports: DataFrame, fraction: float = 0.75, timeout_s: float = 2.0) -> DataFrame:
    """Label every report accepted, duplicate, late or inactive, with its tick's open and close times.

    A tick opens at the earliest ``tick_opened_at`` of its reports and closes at
    the earlier of its timeout (none for blocking runs) and the first report of
    the ``k``-th distinct zone to report after opening, ``k = min(ceil(fraction
    x active zones), zones that reported)``.
    """
    r = reports.withColumn("_a", micros("arrived_at")).withColumn("_o_row", micros("tick_opened_at"))
    active = r.groupBy("run_id").agg(F.count_distinct("zone_id").alias("active"))
    tick = r.groupBy("run_id", "tick_id").agg(F.min("_o_row").alias("_o"), F.first("policy").alias("_policy"))
    r = r.join(tick.drop("_policy"), ["run_id", "tick_id"])
    first = r.where(F.col("_a") >= F.col("_o")).groupBy("run_id", "tick_id", "zone_id").agg(
        F.min_by(F.struct("_a", "report_id"), F.struct("_a", "report_id")).alias("_f"))
    w = Window.partitionBy("run_id", "tick_id").orderBy(F.col("_f._a"), F.col("_f.report_id"))
    firsts = first.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_z", F.count(F.lit(1)).over(Window.partitionBy("run_id", "tick_id")))
    ticks = tick.join(active, "run_id")
    need = F.ceil(_fraction(F.col("_policy"), fraction) * F.col("active") - F.lit(1e-9))
    kth = firsts.join(ticks, ["run_id", "tick_id"]).where(F.col("_pos") == F.least(need, F.col("_z"))).select(
        "run_id", "tick_id", F.col("_f._a").alias("_kth"))
    timeout_us = F.when(F.col("_policy") == "blocking", F.lit(None).cast("bigint")).otherwise(
        F.col("_o") + F.lit(int(round(timeout_s * 1_000_000))))
    closes = ticks.join(kth, ["run_id", "tick_id"], "left").withColumn(
        "_close", F.least(timeout_us, F.col("_kth"))).select("run_id", "tick_id", "active", "_policy", "_close")
    labelled = r.join(closes, ["run_id", "tick_id"])
    state = F.when(F.col("_a") < F.col("_o"), "inactive").when(
        F.col("_close").isNotNull() & (F.col("_a") > F.col("_close")), "late")
    labelled = labelled.withColumn("_state", state)
    w_dup = Window.partitionBy("run_id", "tick_id", "zone_id", F.col("_state").isNull()).orderBy("_a", "report_id")
    labelled = labelled.withColumn("label", F.coalesce(
        F.col("_state"), F.when(F.row_number().over(w_dup) == 1, "accepted").otherwise("duplicate")))
    return labelled.drop("_state", "_o_row")


def _grid(labelled: DataFrame) -> DataFrame:
    """Every (run, active zone, tick of the run): the tick range exploded per zone, then kept only
    for ticks that occur in the run."""
    zones = labelled.groupBy("run_id", "zone_id").agg(F.first("policy").alias("policy"))
    span = labelled.groupBy("run_id").agg(F.min("tick_id").alias("_t0"), F.max("tick_id").alias("_t1"))
    ticks = labelled.select("run_id", "tick_id").distinct()
    grid = zones.join(span, "run_id").withColumn("tick_id", F.explode(F.sequence("_t0", "_t1"))).drop("_t0", "_t1")
    return grid.join(ticks, ["run_id", "tick_id"], "left_semi")


def final_decisions(labelled: DataFrame) -> DataFrame:
    """One row per run, active zone and tick: the accepted decision, else the zone's previous final
    decision, else 'OK'; ``used_fallback`` when nothing was accepted."""
    accepted = labelled.where(F.col("label") == "accepted").select(
        "run_id", "zone_id", "tick_id", F.col("decision").alias("_acc"), "report_id")
    grid = _grid(labelled).join(accepted, ["run_id", "zone_id", "tick_id"], "left")
    carried = carry_forward(grid, ["run_id", "zone_id"], ["tick_id"], "_acc", "_last")
    return carried.select(
        "run_id", "zone_id", "tick_id",
        F.coalesce(F.col("_acc"), F.col("_last"), F.lit("OK")).alias("decision"),
        F.col("_acc").isNull().alias("used_fallback"),
        "report_id",
    )


def tick_metrics(labelled: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Per run and tick: report counts by label, fallbacks, latency summary, tick latency, completion."""
    acc = F.col("label") == "accepted"
    per = labelled.groupBy("run_id", "tick_id").agg(
        F.first("policy").alias("policy"),
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.count_if(acc).cast("bigint").alias("accepted"),
        F.count_if(F.col("label") == "duplicate").cast("bigint").alias("duplicates"),
        F.count_if(F.col("label") == "late").cast("bigint").alias("late"),
        F.count_if(F.col("label") == "inactive").cast("bigint").alias("inactive"),
        F.first("active").alias("_active"),
        F.avg(F.when(acc, F.col("task_latency_s"))).alias("mean_latency_s"),
        F.max(F.when(acc, F.col("task_latency_s"))).alias("max_latency_s"),
        ((F.first("_close") - F.first("_o")) / F.lit(1e6)).alias("tick_latency_s"),
    )
    need = F.ceil(_fraction(F.col("policy"), fraction) * F.col("_active") - F.lit(1e-9))
    return per.select(
        "run_id", "tick_id", "policy", "reports", "accepted", "duplicates", "late", "inactive",
        (F.col("_active") - F.col("accepted")).cast("bigint").alias("fallbacks"),
        "mean_latency_s", "max_latency_s",
        F.when(F.col("mean_latency_s") != 0, F.col("max_latency_s") / F.col("mean_latency_s")).alias("latency_ratio"),
        "tick_latency_s",
        (F.col("accepted") >= need).alias("completed"),
    ).orderBy("run_id", "tick_id")


def repeat_stragglers(labelled: DataFrame, window_ticks: int = 5, min_late: int = 3) -> DataFrame:
    """(run, zone, tick) where the zone was late in at least ``min_late`` of the last ``window_ticks`` ticks."""
    late = labelled.groupBy("run_id", "zone_id", "tick_id").agg(
        F.max((F.col("label") == "late").cast("int")).alias("_late"))
    grid = _grid(labelled).join(late, ["run_id", "zone_id", "tick_id"], "left").fillna(0, ["_late"])
    w = Window.partitionBy("run_id", "zone_id").orderBy("tick_id").rowsBetween(-(window_ticks - 1), 0)
    out = grid.withColumn("late_in_window", F.sum("_late").over(w).cast("int"))
    return out.where(F.col("late_in_window") >= min_late).select(
        "run_id", "zone_id", "tick_id", "late_in_window").orderBy("run_id", "zone_id", "tick_id")


def first_arrivals(reports: DataFrame) -> DataFrame:
    """One report per (run, zone, tick): the earliest arrival, ties by smaller report id."""
    best = reports.groupBy("run_id", "zone_id", "tick_id").agg(
        F.min_by(F.struct("report_id", "arrived_at", "decision"), F.struct("arrived_at", "report_id")).alias("r"))
    return best.select("run_id", "zone_id", "tick_id", "r.report_id", "r.arrived_at", "r.decision")


def zone_state(labelled: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per run and active zone: closed ticks, last tick and its decision, report counts by label,
    fallbacks and ticks whose final decision is NEED."""
    per_label = labelled.groupBy("run_id", "zone_id").agg(
        *[F.count_if(F.col("label") == lab).cast("bigint").alias(name)
          for lab, name in (("accepted", "accepted"), ("duplicate", "duplicates"), ("late", "late"),
                            ("inactive", "inactive"))])
    per_tick = decisions.groupBy("run_id", "zone_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("closed_ticks"),
        F.max("tick_id").alias("last_tick"),
        F.max_by("decision", "tick_id").alias("last_decision"),
        F.count_if("used_fallback").cast("bigint").alias("fallbacks"),
        F.count_if(F.col("decision") == "NEED").cast("bigint").alias("need_ticks"),
    )
    return per_tick.join(per_label, ["run_id", "zone_id"], "left").select(
        "run_id", "zone_id", "closed_ticks", "last_tick", "last_decision",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accepted", "duplicates", "late", "inactive")],
        "fallbacks", "need_ticks").orderBy("run_id", "zone_id")
