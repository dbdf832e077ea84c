"""Feature transforms: calendar features, datetime detection, model frames,
alignment, cleaning, clipping, imputation, scaling, encodings and fault
injection.  Fitted parameters (medians, means, vocabularies, encodings) are
small aggregates joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import NUMERIC_TYPES, duration_minutes, hash_draw
from keelson.functions.draws import at_or_below, copy_index, kth_smallest, kth_smallest_many
from keelson.functions.joins import attach_row, bounded_broadcast
from keelson.functions.ordering import global_rank

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"


def calendar_features(df: DataFrame, ts: str = PICKUP, end: str = DROPOFF, prefix: str = "pickup_") -> DataFrame:
    """Year, month, weekday (Monday = 0) and hour of ``ts``, and signed ``duration_min``."""
    out = df.withColumns({
        f"{prefix}year": F.year(ts),
        f"{prefix}month": F.month(ts),
        f"{prefix}weekday": F.weekday(ts),
        f"{prefix}hour": F.hour(ts),
    })
    if end in df.columns:
        out = out.withColumn("duration_min", duration_minutes(ts, end))
    return out


def parses_as_datetime(c: Column) -> Column:
    """True when text is ``YYYY-MM-DD`` with an optional `` ``/``T`` time naming a valid instant."""
    text = c.cast("string")
    shaped = text.rlike(DATETIME_PATTERN)
    valid = F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz").isNotNull()
    return F.coalesce(shaped & valid, F.lit(False))


def detect_datetimes(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per string column: share of all rows that parse as a datetime, and whether it converts."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(parses_as_datetime(F.col(c))).alias(f"{c}__ok") for c in cols]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {i}, `{c}__ok`" for i, c in enumerate(cols))
    long = row.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column, _ord, ok)")
    frac = F.try_divide(F.col("ok").cast("double"), F.col("__rows").cast("double"))
    return long.select("column", "_ord", frac.alias("parse_frac")).withColumn(
        "converted", F.coalesce(F.col("parse_frac") > threshold, F.lit(False))).orderBy("_ord").drop("_ord")


def convert_datetimes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given text columns to ``timestamp_ntz``; values that do not parse become null."""
    return df.withColumns({
        c: F.when(parses_as_datetime(F.col(c)), F.regexp_replace(F.col(c), "T", " ").try_cast("timestamp_ntz"))
        for c in columns
    })


def tip_model_frame(df: DataFrame, target: str = "tip_amount", key: str = "trip_id",
                    exclude: Sequence[str] = ("tip_amount", "total_amount", "trip_id"),
                    card_only: bool = True) -> tuple[DataFrame, list[str]]:
    """Card trips with calendar features, a ``label`` (null tip as 0) and numeric features as double.

    Returns the frame ``key, label, *features`` and the ordered feature list.
    """
    if target not in df.columns:
        raise KeyError(f"target column {target!r} is missing")
    framed = calendar_features(df)
    if card_only:
        framed = framed.where(F.col("payment_type") == 1)
    feats = [f.name for f in framed.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in set(exclude)]
    out = framed.select(F.col(key), F.coalesce(F.col(target).cast("double"), F.lit(0.0)).alias("label"),
                        *[F.col(c).cast("double").alias(c) for c in feats])
    return out, feats


def align_features(df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Select features in their saved order, cast to double; raise listing any missing column."""
    missing = [c for c in feature_cols if c not in df.columns]
    if missing:
        raise KeyError(f"missing feature columns: {missing}")
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in feature_cols])


def cutoff_clean(df: DataFrame, columns: Sequence[str], cutoff: float = 10.0) -> DataFrame:
    """Rows whose features are all non-null and strictly inside ``(-cutoff, cutoff)``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (F.abs(F.col(c)) < F.lit(float(cutoff)))
    return df.where(cond)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of linearly interpolated medians of non-null values (null for an all-null column)."""
    return df.agg(*[F.percentile(F.col(c), F.lit(0.5)).cast("double").alias(c) for c in columns])


def impute(df: DataFrame, medians: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values from a one-row table of fitted medians."""
    renamed = medians.select(*[F.col(c).alias(f"__m_{c}") for c in columns])
    joined = attach_row(df, renamed)
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__m_{c}")) for c in columns}).drop(
        *[f"__m_{c}" for c in columns])


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of means and population deviations of non-null values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"__mu_{c}"), F.stddev_pop(c).alias(f"__sd_{c}")]
    return df.agg(*aggs)


def standardize(df: DataFrame, scaler: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x - mean) / sd``, or ``x - mean`` when the deviation is 0; null stays null."""
    joined = attach_row(df, scaler)
    z = {}
    for c in columns:
        centred = F.col(c) - F.col(f"__mu_{c}")
        z[c] = F.when(F.col(f"__sd_{c}") > 0, centred / F.col(f"__sd_{c}")).otherwise(centred)
    return joined.withColumns(z).drop(*[f"__mu_{c}" for c in columns], *[f"__sd_{c}" for c in columns])


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], var_name: str = "feature",
         value_name: str = "z") -> DataFrame:
    """Wide to long rows ``ids, feature, value``."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), var_name, value_name)


def enrich_events(df: DataFrame, ts: str = "event_ts", latency: str = "latency_ms") -> DataFrame:
    """Hour, purchase and crash flags, and a latency band (fast, stable, slow, spiky)."""
    lat = F.col(latency)
    band = (F.when((lat > -1) & (lat <= 60), "fast").when((lat > 60) & (lat <= 120), "stable")
            .when((lat > 120) & (lat <= 240), "slow").when(lat > 240, "spiky"))
    return df.select(
        "event_id",
        F.hour(ts).cast("int").alias("hour"),
        (F.col("event_type") == "purchase").alias("is_purchase"),
        (F.col("event_type") == "crash").alias("is_crash"),
        band.alias("latency_band"),
    )


def one_hot_index(ref: DataFrame, cur: DataFrame, col: str, key: str, out_col: str = "zone_id") -> DataFrame:
    """Index of each current value in a vocabulary fixed on the reference (ascending distinct values).

    Unseen values share the last slot, index ``vocab_size``, so the encoded
    width ``vocab_size + 1`` never depends on the current batch.
    """
    vocab = ref.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).distinct()
    # Positions come from a distributed sort, so a large vocabulary is not ranked in one task.
    vocab = global_rank(vocab, [F.col("_v").asc()], "_pos").select("_v", (F.col("_pos") - 1).cast("int").alias("index"))
    size = vocab.agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    joined = cur.select(key, F.col(col).alias("_v")).join(bounded_broadcast(vocab), "_v", "left")
    out = attach_row(joined, size)
    return out.select(key, F.col("_v").alias(out_col), F.coalesce("index", "vocab_size").alias("index"), "vocab_size")


def target_encode(ref: DataFrame, cur: DataFrame, col: str, label: Column, m: float = 10.0,
                  out_col: str = "zone_id") -> DataFrame:
    """Smoothed mean label per category ``(s + m * global) / (n + m)``; unseen gets the global mean."""
    labelled = ref.select(F.col(col).alias("_v"), label.cast("double").alias("_y"))
    glob = labelled.agg(F.avg("_y").alias("_global"))
    per = labelled.groupBy("_v").agg(F.count(F.lit(1)).alias("n_ref"), F.sum("_y").alias("_s"))
    values = cur.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).distinct()
    joined = attach_row(values.join(per, "_v", "left"), glob)
    enc = F.when(F.col("n_ref").isNull(), F.col("_global")).otherwise(
        (F.col("_s") + F.lit(float(m)) * F.col("_global")) / (F.col("n_ref") + F.lit(float(m))))
    return joined.select(F.col("_v").alias(out_col), F.coalesce("n_ref", F.lit(0)).cast("bigint").alias("n_ref"),
                         enc.alias("encoding")).orderBy(out_col)


# Fault shares per severity: (null each of four columns, negative distance, bad payment code, reversed times).
FAULT_SHARES = {
    "low": (0.01, 0.01, None, None),
    "medium": (0.02, 0.01, 0.01, 0.005),
    "high": (0.02, 0.01, 0.01, 0.005),
}
NULLED_COLUMNS = ("trip_distance", "fare_amount", "payment_type", "tip_amount")


def fault_count(frac: float | None, n: int) -> int:
    """``max(1, floor(frac * n))`` computed exactly, or 0 when the fault is off."""
    if frac is None:
        return 0
    return max(1, int(Fraction(str(frac)) * n))


def inject_faults(df: DataFrame, seed: int = 0, severity: str = "medium", key: str = "trip_id") -> DataFrame:
    """Reproducible table-to-table faults, applied in order to the result so far.

    Each fault hits the ``max(1, floor(frac * n))`` rows smallest by
    ``(draw(purpose, key), key)``; copies of one key are told apart by a copy
    number.  Nulls in distance, fare, payment type and tip; a negative
    distance; payment type 99; dropoff five minutes before pickup; at high
    severity the fare column is dropped.
    """
    null_frac, neg_frac, pay_frac, time_frac = FAULT_SHARES[severity]
    n = df.count()
    base = copy_index(df, key)
    keys = [key, "_copy"]
    plan = [(f"null_{c}", null_frac, c) for c in NULLED_COLUMNS]
    plan += [("neg_distance", neg_frac, None), ("bad_payment", pay_frac, None), ("reversed_time", time_frac, None)]
    draws = {purpose: hash_draw(seed, purpose, key) for purpose, _, _ in plan}
    with_draws = base.withColumns({f"_d_{p}": d for p, d in draws.items()})
    thresholds = kth_smallest_many(
        with_draws, {p: (fault_count(frac, n), f"_d_{p}") for p, frac, _ in plan}, keys)
    flags = {p: at_or_below(f"_d_{p}", keys, thresholds[p]) for p, _, _ in plan}
    out = with_draws
    for purpose, _, col in plan[:4]:
        out = out.withColumn(col, F.when(flags[purpose], F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col)))
    out = out.withColumn("trip_distance", F.when(flags["neg_distance"], -F.abs(F.coalesce(F.col("trip_distance"), F.lit(1.0))))
                         .otherwise(F.col("trip_distance")))
    out = out.withColumn("payment_type", F.when(flags["bad_payment"], F.lit(99.0)).otherwise(F.col("payment_type")))
    out = out.withColumn(DROPOFF, F.when(flags["reversed_time"], F.col(PICKUP) - F.expr("INTERVAL 5 MINUTES"))
                         .otherwise(F.col(DROPOFF)))
    out = out.drop("_copy", *[f"_d_{p}" for p in draws])
    if severity == "high":
        out = out.drop("fare_amount")
    return out.select(*[c for c in df.columns if c in out.columns])


def gaussian(seed: int, purpose: str, key: str, sd: float) -> Column:
    """A normal draw with deviation ``sd`` from two hash draws (Box-Muller)."""
    scale = float(2 ** 32)
    u1 = (hash_draw(seed, f"{purpose}:u1", key) + F.lit(0.5)) / F.lit(scale)
    u2 = (hash_draw(seed, f"{purpose}:u2", key) + F.lit(0.5)) / F.lit(scale)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2) * F.lit(float(sd))


def inject_noise(df: DataFrame, features: Sequence[str], label: str = "y", key: str = "point_id", seed: int = 0,
                 n_outliers: int = 18, n_nans: int = 10, label_noise: float = 0.05, noise_sd: float = 30.0) -> DataFrame:
    """Dirty copy of labelled rows: additive N(0, sd) noise on outlier rows, a null first feature on
    others, and ``floor(label_noise * n)`` flipped binary labels.  Keys must be unique."""
    n = df.count()
    d = df.withColumns({"_d_out": hash_draw(seed, "outlier", key), "_d_nan": hash_draw(seed, "nan", key),
                        "_d_flip": hash_draw(seed, "flip", key)})
    out_thr = kth_smallest(d, n_outliers, "_d_out", [key])
    d = d.withColumn("_out", at_or_below("_d_out", [key], out_thr))
    rest = d.where(~F.col("_out"))
    nan_thr = kth_smallest(rest, n_nans, "_d_nan", [key])
    flip_thr = kth_smallest(d, int(Fraction(str(label_noise)) * n), "_d_flip", [key])
    is_nan = ~F.col("_out") & at_or_below("_d_nan", [key], nan_thr)
    flipped = at_or_below("_d_flip", [key], flip_thr)
    noisy = {c: F.when(F.col("_out"), F.col(c) + gaussian(seed, f"noise_{c}", key, noise_sd)).otherwise(F.col(c))
             for c in features}
    out = d.withColumns(noisy)
    out = out.withColumn(features[0], F.when(is_nan, F.lit(None).cast("double")).otherwise(F.col(features[0])))
    out = out.withColumn(label, F.when(flipped, F.lit(1) - F.col(label)).otherwise(F.col(label)).cast(df.schema[label].dataType))
    return out.select(*df.columns)


def select_filter(df: DataFrame, columns: Sequence[str] | None = None, regex: str | None = None,
                  type_names: Sequence[str] | None = None, equals: Mapping[str, object] | None = None,
                  isin: Mapping[str, Sequence] | None = None, not_null: Sequence[str] = ()) -> DataFrame:
    """Project by name, type or regular expression and filter by equality, membership or non-null."""
    import re

    out = df
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    out = out.where(cond)
    picked = list(df.columns)
    if columns is not None:
        picked = [c for c in picked if c in set(columns)]
    if regex is not None:
        picked = [c for c in picked if re.fullmatch(regex, c)]
    if type_names is not None:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        picked = [c for c in picked if types[c] in set(type_names)]
    return out.select(*picked)
