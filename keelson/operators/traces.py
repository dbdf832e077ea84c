"""Training-log and profiler-trace analytics.

Spans are half-open intervals ``[ts_us, ts_us + dur_us)`` per run, rank and
stream.  Containment and overlap are answered with as-of lookups and running
maxima along each timeline (see :mod:`keelson.functions.asof` and
:mod:`keelson.functions.timeline`) instead of joining every span with every
other span of its rank.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.asof import carry_forward
from keelson.functions.timeline import prefix_agg, running_state

# Timeline buckets of one second: running aggregates are split at these boundaries.
BUCKET_US = 1_000_000
SUMMARY_PATTERN = r"(\w+)=(.*?)(?= \w+=|$)"

# Phases of a training step on the main CPU stream: name -> (match kind, text).
PHASES = {
    "data_wait": ("prefix", "enumerate(DataLoader)"),
    "forward": ("exact", "forward"),
    "backward": ("exact", "backward"),
    "optimizer": ("prefix", "Optimizer.step"),
}

# Price per device hour.
DEVICE_PRICES = {"Accel T16": 0.4, "Accel X40": 0.8, "Accel Z100": 1.6, "Volt 3090": 0.5}


def _bucket(ts: str = "ts_us") -> Column:
    return F.floor(F.col(ts) / F.lit(BUCKET_US))


def clean_spans(spans: DataFrame) -> DataFrame:
    """Distinct complete spans with a non-negative duration and their end time."""
    x = spans.distinct().where((F.col("ph") == "X") & (F.col("dur_us") >= 0))
    return x.withColumn("end_us", F.col("ts_us") + F.col("dur_us"))


def parse_summaries(logs: DataFrame) -> DataFrame:
    """One row per log line holding a ``key=value`` summary, as a map; trailing carriage returns ignored."""
    line = F.regexp_replace(F.col("line"), r"\r$", "")
    summary = logs.withColumn("_line", line).where(
        F.col("_line").contains("profiled_images=") & F.col("_line").contains("profiled_seconds="))
    keys = F.regexp_extract_all(F.col("_line"), F.lit(SUMMARY_PATTERN), 1)
    values = F.regexp_extract_all(F.col("_line"), F.lit(SUMMARY_PATTERN), 2)
    return summary.withColumn("kv", F.map_from_arrays(keys, values))


def throughput_summary(logs: DataFrame) -> DataFrame:
    """Per run: ranks, reporting ranks, images, seconds, images per second, step time, loss, device."""
    run = F.regexp_extract(F.col("log_file"), r"^(.*)/[^/]*$", 1)
    files = logs.withColumn("run", run)
    ranks = files.groupBy("run").agg(F.count_distinct("log_file").cast("int").alias("ranks"))
    s = parse_summaries(files)
    kv = F.col("kv")
    s = s.select(
        "run", "log_file",
        kv.getItem("rank").try_cast("int").alias("rank"),
        kv.getItem("device_name").alias("device_name"),
        kv.getItem("profiled_images").try_cast("bigint").alias("images"),
        kv.getItem("profiled_seconds").try_cast("double").alias("seconds"),
        kv.getItem("profiled_steps").try_cast("bigint").alias("steps"),
        kv.getItem("loss").try_cast("double").alias("loss"),
    )
    step_ms = F.when(F.col("steps") > 0, F.lit(1000.0) * F.col("seconds") / F.col("steps"))
    per = s.groupBy("run").agg(
        F.count_distinct("log_file").cast("int").alias("reporting_ranks"),
        F.sum("images").cast("bigint").alias("images"),
        F.max("seconds").alias("seconds"),
        F.avg(step_ms).alias("step_ms_mean"),
        F.avg("loss").alias("final_loss"),
        F.min_by("device_name", F.struct("rank", "log_file")).alias("device_name"),
    )
    out = ranks.join(per, "run", "left")
    return out.select(
        "run", "ranks", F.coalesce("reporting_ranks", F.lit(0)).cast("int").alias("reporting_ranks"),
        "images", "seconds",
        F.when(F.col("seconds") > 0, F.col("images") / F.col("seconds")).alias("images_per_s"),
        "step_ms_mean", "final_loss", "device_name",
    ).orderBy("run")


def sweep_ranking(throughput: DataFrame, prices: Mapping[str, float] = DEVICE_PRICES) -> DataFrame:
    """Rank runs by throughput within their architecture, with speed-up and images per unit cost."""
    pattern = r"_([^_]+)_b(\d+)_w(\d+)$"
    runs = throughput.where(F.col("images_per_s").isNotNull()).select(
        "run",
        F.regexp_extract("run", pattern, 1).alias("arch"),
        F.regexp_extract("run", pattern, 2).try_cast("int").alias("batch"),
        F.regexp_extract("run", pattern, 3).try_cast("int").alias("workers"),
        "device_name", "images_per_s",
    )
    base = runs.where(F.col("workers") == 0).groupBy("arch", "batch", "device_name").agg(
        F.avg("images_per_s").alias("_base"))
    price = F.create_map(*[x for k, v in prices.items() for x in (F.lit(k), F.lit(float(v)))])
    out = runs.join(base, ["arch", "batch", "device_name"], "left")
    w = Window.partitionBy("arch").orderBy(F.col("images_per_s").desc(), F.col("run").asc())
    return out.select(
        "run", "arch", "batch", "workers", "device_name", "images_per_s",
        (F.col("images_per_s") / F.col("_base")).alias("speedup"),
        (F.col("images_per_s") * F.lit(3600.0) / price[F.col("device_name")]).alias("images_per_cost"),
        F.row_number().over(w).cast("int").alias("rank"),
    ).orderBy("arch", "rank")


def _phase_of(name: Column) -> Column:
    expr = None
    for phase, (kind, text) in PHASES.items():
        cond = name.startswith(text) if kind == "prefix" else (name == text)
        expr = F.when(cond, phase) if expr is None else expr.when(cond, phase)
    return expr


def span_breakdown(spans: DataFrame, step_prefix: str = "ProfilerStep#") -> DataFrame:
    """Each phase's time inside profiler steps per run and rank, its share, and the rank imbalance.

    Steps do not overlap, so a phase span lies in a step exactly when it lies
    in the latest step that started at or before it: an as-of lookup along the
    rank's timeline.
    """
    x = clean_spans(spans).where(F.col("stream") == "cpu:main")
    steps = x.where(F.col("name").startswith(step_prefix) & F.substring_index(F.col("name"), step_prefix, -1).rlike(r"^\d+$"))
    phases = x.withColumn("phase", _phase_of(F.col("name"))).where(F.col("phase").isNotNull())
    facts = steps.select("run_id", "rank", "ts_us", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("phase"),
                         F.lit(None).cast("bigint").alias("dur_us"), F.lit(None).cast("bigint").alias("end_us"),
                         F.struct(F.col("name").alias("step"), F.col("ts_us").alias("s0"),
                                  F.col("end_us").alias("s1")).alias("_fact"))
    probes = phases.select("run_id", "rank", "ts_us", F.lit(1).alias("_kind"), "phase", "dur_us", "end_us",
                           F.lit(None).cast("struct<step:string,s0:bigint,s1:bigint>").alias("_fact"))
    line = carry_forward(facts.unionByName(probes), ["run_id", "rank"], ["ts_us", "_kind"], "_fact", "_step",
                         bucket=_bucket())
    inside = line.where((F.col("_kind") == 1) & (F.col("end_us") <= F.col("_step.s1")) & (F.col("ts_us") >= F.col("_step.s0")))
    per = inside.groupBy("run_id", "rank", "phase").agg(
        F.count_distinct("_step.step").cast("bigint").alias("steps"),
        F.sum("dur_us").cast("bigint").alias("phase_us"))
    step_total = steps.groupBy("run_id", "rank").agg(F.sum("dur_us").alias("_step_us"))
    out = per.join(step_total, ["run_id", "rank"], "left").withColumn(
        "share", F.try_divide(F.col("phase_us").cast("double"), F.col("_step_us").cast("double")))
    w = Window.partitionBy("run_id", "phase")
    imb = F.when(F.min("phase_us").over(w) > 0, F.max("phase_us").over(w) / F.min("phase_us").over(w))
    return out.withColumn("imbalance", imb.cast("double")).select(
        "run_id", "rank", "phase", "steps", "phase_us", "share", "imbalance").orderBy("run_id", "rank", "phase")


BOTTLENECKS = ("compute", "communication", "input", "other")


def _is_step(prefix: str = "ProfilerStep#") -> Column:
    name = F.col("name")
    return (F.col("stream") == "cpu:main") & name.startswith(prefix) & F.substring_index(name, prefix, -1).rlike(r"^\d+$")


def step_time_shares(spans: DataFrame) -> DataFrame:
    """What each rank's step time goes to: compute, communication that no compute hides, waiting for input, the rest.

    Spans begin and end at points of time, and between two points nothing
    changes, so each stretch inside a step goes to the first kind that is open.
    """
    kinds = {
        "step": _is_step(),
        "compute": (F.col("cat") == "kernel") & (F.col("stream") == "gpu:7"),
        "communication": F.col("name") == "nccl:all_reduce",
        "input": (F.col("stream") == "cpu:main") & (_phase_of(F.col("name")) == "data_wait"),
    }
    flags = {kind: F.coalesce(cond, F.lit(False)).cast("int") for kind, cond in kinds.items()}
    marked = clean_spans(spans).select("run_id", "rank", "ts_us", "end_us", *[f.alias(kind) for kind, f in flags.items()]).where(
        " + ".join(kinds) + " > 0")
    ends = marked.select("run_id", "rank", F.explode(F.array(
        F.struct(F.col("ts_us").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_us").alias("at"), F.lit(-1).alias("change")))
    ).alias("end"), *kinds)
    points = ends.groupBy("run_id", "rank", F.col("end.at").alias("at")).agg(*[F.sum(F.col(k) * F.col("end.change")).alias(k) for k in kinds])
    open_now = running_state(points, ["run_id", "rank"], "at", list(kinds), _bucket("at")).where(F.col("step") > 0)
    first = F.when(F.col("compute") > 0, "compute").when(F.col("communication") > 0, "communication").when(F.col("input") > 0, "input").otherwise("other")
    length = F.col("until") - F.col("at")
    per = open_now.withColumn("_kind", first).groupBy("run_id", "rank").agg(
        F.sum(length).cast("bigint").alias("step_us"), *[F.sum(F.when(F.col("_kind") == k, length).otherwise(0)).alias(k) for k in BOTTLENECKS])
    shares = [(F.col(k) / F.col("step_us")).alias(f"{k}_share") for k in BOTTLENECKS]
    largest = F.greatest(*BOTTLENECKS)
    bottleneck = F.coalesce(*[F.when(F.col(k) == largest, k) for k in BOTTLENECKS])
    return per.where(F.col("step_us") > 0).select("run_id", "rank", "step_us", *shares, bottleneck.alias("bottleneck"))


def _with_prev_end(x: DataFrame, keys: list[str]) -> DataFrame:
    """Add the largest end of the spans that start before each span (ties broken by end, then row)."""
    return prefix_agg(x, keys, ["ts_us", "end_us"], "end_us", "_prev_end", kind="max", bucket=_bucket(),
                      inclusive=False)


def stream_utilisation(spans: DataFrame) -> DataFrame:
    """Per run, rank and stream: captured span, busy time (union of intervals), idle gaps, longest gap.

    With spans sorted by start, a gap opens before a span exactly when it
    starts after the largest end seen so far; busy time is the captured span
    minus the gaps.
    """
    keys = ["run_id", "rank", "stream"]
    x = _with_prev_end(clean_spans(spans), keys)
    gap = F.when(F.col("ts_us") > F.col("_prev_end"), F.col("ts_us") - F.col("_prev_end"))
    per = x.groupBy(*keys).agg(
        (F.max("end_us") - F.min("ts_us")).cast("bigint").alias("captured_us"),
        F.coalesce(F.sum(gap), F.lit(0)).alias("_gaps_us"),
        F.count(gap).cast("bigint").alias("gaps"),
        F.coalesce(F.max(gap), F.lit(0)).cast("bigint").alias("max_gap_us"),
    )
    return per.select(
        *keys, "captured_us", (F.col("captured_us") - F.col("_gaps_us")).cast("bigint").alias("busy_us"),
        F.when(F.col("captured_us") > 0, (F.col("captured_us") - F.col("_gaps_us")) / F.col("captured_us"))
        .alias("utilisation"),
        "gaps", "max_gap_us",
    ).orderBy(*keys)


def interval_overlap(spans: DataFrame, comm_name: str = "nccl:all_reduce", compute_stream: str = "gpu:7",
                     compute_cat: str = "kernel") -> DataFrame:
    """Per communication span: its overlap with the union of compute kernels on the same rank.

    Busy time of the compute union up to an instant ``t`` is
    ``min(t, E(t)) - S - G(t)``, where ``S`` is the first compute start, ``E(t)``
    the largest compute end among spans starting at or before ``t`` and
    ``G(t)`` the total idle gap before those spans.  ``E`` and ``G`` are running
    aggregates along the rank's timeline (split into time buckets), so the
    overlap of ``[a, b)`` is ``busy(b) - busy(a)`` without pairing spans.
    """
    keys = ["run_id", "rank"]
    x = clean_spans(spans)
    compute = _with_prev_end(x.where((F.col("stream") == compute_stream) & (F.col("cat") == compute_cat)), keys)
    gap = F.when(F.col("ts_us") > F.col("_prev_end"), F.col("ts_us") - F.col("_prev_end")).otherwise(F.lit(0))
    facts = compute.select(*keys, F.col("ts_us").alias("t"), F.lit(0).alias("_kind"), F.col("end_us").alias("_e"),
                           gap.alias("_g"), F.lit(None).cast("bigint").alias("ts_us"), F.lit(None).cast("string").alias("_end"))
    comm = x.where(F.col("name") == comm_name).select(*keys, "ts_us", "dur_us", "end_us").distinct()
    probes = comm.select(*keys, F.col("ts_us").alias("t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_e"),
                         F.lit(None).cast("bigint").alias("_g"), "ts_us", F.lit("a").alias("_end")).unionByName(
        comm.select(*keys, F.col("end_us").alias("t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_e"),
                    F.lit(None).cast("bigint").alias("_g"), "ts_us", F.lit("b").alias("_end")))
    line = facts.unionByName(probes)
    line = prefix_agg(line, keys, ["t", "_kind"], "_e", "_max_end", kind="max", bucket=_bucket("t"))
    line = prefix_agg(line, keys, ["t", "_kind"], "_g", "_gaps", kind="sum", bucket=_bucket("t"))
    first = compute.groupBy(*keys).agg(F.min("ts_us").alias("_first"))
    at = line.where(F.col("_kind") == 1).join(first, keys, "left")
    busy = F.when(F.col("_max_end").isNull(), F.lit(0)).otherwise(
        F.least(F.col("t"), F.col("_max_end")) - F.col("_first") - F.coalesce(F.col("_gaps"), F.lit(0)))
    at = at.withColumn("_busy", busy)
    pivot = at.groupBy(*keys, "ts_us").agg(
        F.max(F.when(F.col("_end") == "a", F.col("_busy"))).alias("_ba"),
        F.max(F.when(F.col("_end") == "b", F.col("_busy"))).alias("_bb"))
    out = comm.join(pivot, [*keys, "ts_us"])
    overlap = (F.col("_bb") - F.col("_ba")).cast("bigint")
    return out.select(*keys, "ts_us", "dur_us", overlap.alias("overlap_us"),
                      F.when(F.col("dur_us") > 0, overlap / F.col("dur_us")).alias("overlap_share")).orderBy(*keys, "ts_us")


def memory_timeline(spans: DataFrame) -> DataFrame:
    """Per run and rank: memory events, final and peak allocated bytes, when the peak was first
    reached, and bytes allocated inside forward and backward spans."""
    keys = ["run_id", "rank"]
    d = spans.distinct()
    mem = d.where((F.col("name") == "[memory]") & F.col("bytes").isNotNull())
    per_ts = mem.groupBy(*keys, "ts_us").agg(F.sum("bytes").alias("_delta"), F.count(F.lit(1)).alias("_n"))
    levels = prefix_agg(per_ts, keys, ["ts_us"], "_delta", "level", kind="sum", bucket=_bucket())
    summary = levels.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.max_by("level", "ts_us").cast("bigint").alias("final_bytes"),
        F.greatest(F.max("level"), F.lit(0)).cast("bigint").alias("peak_bytes"),
        F.min_by("ts_us", F.struct(-F.col("level"), F.col("ts_us"))).alias("_peak_ts"),
        F.max("level").alias("_max"),
    ).withColumn("peak_ts_us", F.when(F.col("_max") > 0, F.col("_peak_ts")).cast("bigint")).drop("_peak_ts", "_max")
    x = clean_spans(spans)
    parts = [summary]
    for phase in ("forward", "backward"):
        sp = x.where(F.col("name") == phase).select(*keys, "ts_us", F.col("end_us").alias("_end"),
                                                    F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("bytes"))
        ev = mem.select(*keys, "ts_us", F.lit(None).cast("bigint").alias("_end"), F.lit(1).alias("_kind"), "bytes")
        line = prefix_agg(sp.unionByName(ev), keys, ["ts_us", "_kind"], "_end", "_cover", kind="max", bucket=_bucket())
        inside = line.where((F.col("_kind") == 1) & (F.col("ts_us") < F.col("_cover")) & (F.col("bytes") > 0))
        parts.append(inside.groupBy(*keys).agg(F.sum("bytes").cast("bigint").alias(f"alloc_{phase}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, keys, "left")
    return out.select(*keys, "events", "final_bytes", "peak_bytes", "peak_ts_us",
                      F.coalesce("alloc_forward", F.lit(0)).cast("bigint").alias("alloc_forward"),
                      F.coalesce("alloc_backward", F.lit(0)).cast("bigint").alias("alloc_backward")).orderBy(*keys)
