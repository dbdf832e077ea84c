"""Descriptive aggregates of trip slices: counts, shares, summaries, histograms,
correlations, period and zone activity, approximate profiles and fingerprints.

Per-column statistics are computed either in one wide aggregate or by
unpivoting to ``(column, value)`` rows and grouping by column, never with one
job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import NUMERIC_TYPES, file_slice, safe_div, type_name
from keelson.functions.joins import attach_row, bounded_broadcast

DESCRIBE_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def _ordered(spark, names: Sequence[str], col: str = "column") -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{col} string, _ord int")


def value_counts(df: DataFrame, by: str, col: str) -> DataFrame:
    """Count and share of each non-null value of ``col`` per ``by`` group."""
    counts = df.where(F.col(col).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(by)
    return counts.select(
        F.col(by), F.col(col).alias("value"), F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(w)).cast("double").alias("share"),
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quantiles, max and max/min per column."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value").where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(*[F.lit(p) for p in DESCRIBE_PROBS])).alias("q"),
        F.max("value").alias("max"),
    )
    out = _ordered(df.sparkSession, columns).join(stats, "column", "left").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min",
        *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(DESCRIBE_PROBS)],
        "max",
        F.when(F.col("min") != 0, F.col("max") / F.col("min")).alias("ratio"),
    )
    return out.orderBy(F.col("ratio").desc_nulls_last(), "column")


def clipped_histogram(df: DataFrame, col: str, bins: int = 60, q: float = 0.995) -> DataFrame:
    """Equal-width bin counts of values clipped to ``[0, q-quantile]``; the last bin holds the maximum."""
    x = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    cap = x.agg(F.percentile("x", F.lit(q)).alias("cap"))
    clipped = attach_row(x, cap).select(F.least(F.greatest("x", F.lit(0.0)), F.col("cap")).alias("v"))
    rng = clipped.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = attach_row(clipped, rng).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / w), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )
    return out.orderBy("bin")


def target_by_group(df: DataFrame, key: str, target: str) -> DataFrame:
    """Per non-null key: size, mean and median target, and zero, positive and missing shares."""
    t = F.col(target)
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(t).alias("mean_tip"),
        F.percentile(t, F.lit(0.5)).alias("median_tip"),
        F.count_if((t == 0) | t.isNull()).alias("_zero"),
        F.count_if(t > 0).alias("_pos"),
        F.count_if(t.isNull()).alias("_miss"),
    )
    return out.select(
        key, F.col("size").cast("bigint").alias("size"), "mean_tip", F.col("median_tip").cast("double").alias("median_tip"),
        (F.col("_zero") / F.col("size")).alias("zero_share"),
        (F.col("_pos") / F.col("size")).alias("positive_share"),
        (F.col("_miss") / F.col("size")).alias("missing_share"),
    ).orderBy(key)


def monthly_totals(df: DataFrame, by: str = "slice") -> DataFrame:
    """Trips with a pickup time, total paid and mean fare per slice."""
    return df.groupBy(by).agg(
        F.count("lpep_pickup_datetime").cast("bigint").alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_paid"),
        F.avg("fare_amount").alias("mean_fare"),
    ).orderBy(by)


def daily_profile(df: DataFrame, by: str = "slice") -> DataFrame:
    """Per slice and pickup date: trips, mean fare and passengers, card and cash shares of all rows."""
    out = df.withColumn("day", F.to_date("lpep_pickup_datetime")).groupBy(by, "day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("passenger_count").alias("mean_passengers"),
        F.count_if(F.col("payment_type") == 1).alias("_card"),
        F.count_if(F.col("payment_type") == 2).alias("_cash"),
    )
    return out.select(
        by, "day", F.col("trips").cast("bigint").alias("trips"), "mean_fare", "mean_passengers",
        (F.col("_card") / F.col("trips")).alias("card_share"), (F.col("_cash") / F.col("trips")).alias("cash_share"),
    ).orderBy(by, "day")


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null for zero variance."""
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def target_correlation(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Correlation of each column with the target on pairwise-complete rows, by absolute value."""
    t = F.col(target).cast("double")
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.regr_count(t, x).alias(f"{c}__n"), pearson(x, t).alias(f"{c}__r")]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__r`" for c in columns)
    long = row.selectExpr(f"stack({len(columns)}, {stack}) as (column, n_pairs, corr)")
    out = long.select("column", F.col("n_pairs").cast("bigint").alias("n_pairs"),
                      F.when(F.col("n_pairs") >= 2, F.col("corr")).cast("double").alias("corr"))
    return out.orderBy(F.abs("corr").desc_nulls_last(), "column")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, diagonal included, as long rows."""
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        xa = F.col(a).cast("double")
        aggs.append(F.var_pop(xa).alias(f"{a}__var"))
        for b in cols[i + 1:]:
            aggs.append(pearson(xa, F.col(b).cast("double")).alias(f"{a}__{b}"))
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                expr = f"CASE WHEN `{a}__var` > 0 THEN 1.0D END"
            elif i < j:
                expr = f"`{a}__{b}`"
            else:
                expr = f"`{b}__{a}`"
            entries.append(f"'{a}', '{b}', {expr}")
    long = row.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (a, b, corr)")
    return long.select("a", "b", F.col("corr").cast("double").alias("corr"))


def clip_log(df: DataFrame, key: str, columns: Sequence[str], q: float = 0.995) -> DataFrame:
    """Long rows ``key, feature, value, clipped, log_value``: clip to ``[0, q-quantile]`` then ``ln(1 + x)``."""
    long = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [key], list(columns), "feature", "value")
    caps = long.groupBy("feature").agg(F.percentile("value", F.lit(q)).alias("cap"))
    # One row per column: broadcast.
    joined = long.join(F.broadcast(caps), "feature")
    clipped = F.least(F.greatest(F.col("value"), F.lit(0.0)), F.col("cap"))
    return joined.select(key, "feature", "value", clipped.alias("clipped"), F.log1p(clipped).alias("log_value"))


def distribution_compare(sides: DataFrame, side_col: str, columns: Sequence[str], clip_q: float = 0.995,
                         min_clip: int = 20) -> DataFrame:
    """Per side and column: finite count, non-positive share and quartiles of the positives.

    When there are more than ``min_clip`` positives they are clipped above at
    their ``clip_q`` quantile before the quartiles are taken.  Clipping is a
    monotone map that changes only values above the ``clip_q`` quantile, so the
    quartiles equal those of the unclipped positives and one aggregate suffices.
    """
    long = sides.select(side_col, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [side_col], list(columns), "feature", "value")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    v = F.col("value")
    stats = long.groupBy(side_col, "feature").agg(
        F.count_if(finite).alias("n"),
        F.count_if(finite & (v <= 0)).alias("_nonpos"),
        F.percentile(F.when(finite & (v > 0), v), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    return stats.select(
        F.col(side_col).alias("side"), "feature", F.col("n").cast("bigint").alias("n"),
        safe_div(F.col("_nonpos"), F.col("n")).alias("nonpos_share"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    ).orderBy("side", "feature")


def approx_profile(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Exact rows and nulls, approximate distinct count and median / 99th percentile per column.

    Everything is one aggregate with mergeable sketches (HyperLogLog++ and
    quantile summaries), so no per-column pass and no distinct shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = df.schema.fields
    for f in fields:
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 F.approx_count_distinct(c, rsd).alias(f"{f.name}__nd")]
        if isinstance(f.dataType, NUMERIC_TYPES):
            aggs.append(F.percentile_approx(c.cast("double"), [0.5, 0.99], accuracy).alias(f"{f.name}__q"))
    row = df.agg(*aggs)
    entries = []
    for f in fields:
        if isinstance(f.dataType, NUMERIC_TYPES):
            q50, q99 = f"`{f.name}__q`[0]", f"`{f.name}__q`[1]"
        else:
            q50 = q99 = "CAST(NULL AS DOUBLE)"
        entries.append(f"'{f.name}', `{f.name}__nulls`, `{f.name}__nd`, {q50}, {q99}")
    long = row.selectExpr("__rows", f"stack({len(entries)}, {', '.join(entries)}) as (column, nulls, nd, p50, p99)")
    return long.select(
        "column", F.col("__rows").cast("bigint").alias("n_rows"), F.col("nulls").cast("bigint").alias("nulls"),
        F.col("nd").cast("bigint").alias("distinct_approx"),
        F.col("p50").cast("double").alias("p50_approx"), F.col("p99").cast("double").alias("p99_approx"),
    )


def dominant_period(df: DataFrame, ts: str = "lpep_pickup_datetime", min_rides: int = 1000) -> DataFrame:
    """Months of the most frequent year (ties to the earlier year) with at least ``min_rides`` rows."""
    monthly = df.where(F.col(ts).isNotNull()).groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("month")).agg(F.count(F.lit(1)).alias("rides"))
    yearly = monthly.groupBy("year").agg(F.sum("rides").alias("n"))
    top = yearly.agg(F.min_by("year", F.struct(-F.col("n"), F.col("year"))).alias("year"))
    kept = monthly.join(F.broadcast(top), "year", "left_semi").where(F.col("rides") >= min_rides)
    return kept.select(F.col("year").cast("int"), F.col("month").cast("int"),
                       F.col("rides").cast("bigint")).orderBy("year", "month")


def rows_in_periods(df: DataFrame, periods: DataFrame, ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Rows whose pickup year and month are among ``periods`` (a semi join on a small table)."""
    keyed = df.withColumn("_y", F.year(ts)).withColumn("_m", F.month(ts))
    p = periods.select(F.col("year").alias("_y"), F.col("month").alias("_m"))
    return keyed.join(bounded_broadcast(p), ["_y", "_m"], "left_semi").drop("_y", "_m")


def zone_activity(trips: DataFrame, zones: DataFrame, slices: Sequence[str]) -> DataFrame:
    """Pickups and dropoffs per lookup zone and slice, zero when a zone had none."""
    sliced = trips.withColumn("slice", file_slice("source_file"))
    pu = sliced.groupBy(F.col("PULocationID").alias("zone_id"), "slice").agg(F.count(F.lit(1)).alias("pickups"))
    do = sliced.groupBy(F.col("DOLocationID").alias("zone_id"), "slice").agg(F.count(F.lit(1)).alias("dropoffs"))
    dim = zones.select(F.col("LocationID").cast("bigint").alias("zone_id"), F.col("Zone").alias("zone"),
                       F.col("Borough").alias("borough")).distinct()
    grid = dim.withColumn("slice", F.explode(F.array(*[F.lit(s) for s in slices])))
    out = grid.join(pu, ["zone_id", "slice"], "left").join(do, ["zone_id", "slice"], "left")
    return out.select(
        "zone_id", "slice", "zone", "borough",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
    ).orderBy("zone_id", "slice")


def dataset_fingerprint(df: DataFrame, by: str, name_prefix: str, source_col: str = "source_file") -> DataFrame:
    """Lineage row per slice: name, source, schema, row count and an order-independent digest.

    The digest adds up two 64-bit halves of each row's md5 (of its JSON form,
    which names every non-null field) modulo 2**64: the same for any order or
    partitioning, sensitive to every value and to repeated rows.
    """
    cols = [c for c in df.columns if c != by]
    schema = [f"{f.name}:{type_name(f.dataType)}" for f in df.schema.fields if f.name != by]
    full = {k: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for k in ("timestampFormat", "timestampNTZFormat")}  # to the microsecond
    h = F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]), full))
    hi = F.conv(F.substring(h, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 17, 16), 16, 10).cast("decimal(38,0)")
    mod = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    per = df.groupBy(by).agg(
        F.first(source_col, ignorenulls=True).alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(hi).alias("_hi"),
        F.sum(lo).alias("_lo"),
    )

    def hex16(c: Column) -> Column:
        return F.lower(F.lpad(F.conv((c % mod).cast("string"), 10, 16), 16, "0"))

    return per.select(
        F.concat(F.lit(name_prefix), F.col(by)).alias("name"),
        "source",
        F.array(*[F.lit(s) for s in schema]).alias("schema"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.concat(hex16(F.col("_hi")), hex16(F.col("_lo"))).alias("digest"),
    ).orderBy("name")
