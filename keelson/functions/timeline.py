"""Running sums and maxima along ordered timelines, split into time buckets.

A running aggregate over all rows of a key would run in one task per key.
With a bucket expression the running aggregate is computed inside each
``(key, bucket)``; the totals of earlier buckets (one row per key and bucket)
are combined in afterwards, giving the same values as one long window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_agg(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, kind: str = "sum",
               bucket: Column | None = None, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = running ``sum`` or ``max`` of ``value`` in ``order`` within ``keys``.

    ``inclusive`` includes the current row; otherwise only rows before it.
    Rows of one bucket must be contiguous in ``order`` (the bucket must be a
    non-decreasing function of the order).
    """
    agg = F.sum if kind == "sum" else F.max
    keys = list(keys)
    upper = 0 if inclusive else -1
    order_cols = [F.col(c) for c in order]
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
        return df.withColumn(out, agg(value).over(w))
    b = "_tl_bucket"
    tagged = df.withColumn(b, bucket)
    w_in = Window.partitionBy(*keys, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    inside = tagged.withColumn("_tl_in", agg(value).over(w_in))
    totals = tagged.groupBy(*keys, b).agg(agg(value).alias("_tl_tot"))
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_tl_carry", agg("_tl_tot").over(w_prev)).drop("_tl_tot")
    joined = inside.join(carry, [*keys, b], "left")
    if kind == "sum":
        combined = F.when(F.col("_tl_in").isNull() & F.col("_tl_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_tl_in"), F.lit(0)) + F.coalesce(F.col("_tl_carry"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_tl_in"), F.col("_tl_carry"))
    return joined.withColumn(out, combined).drop("_tl_in", "_tl_carry", b)


def running_state(df: DataFrame, keys: Sequence[str], at: str, changes: Sequence[str], bucket: Column) -> DataFrame:
    """Turn changes at points of time into states that last until the next point.

    ``df`` has one row per ``keys`` and ``at``.  Each column of ``changes`` becomes its
    running total, and ``until`` is the next point of the same keys (null after
    the last).  Only rows of one ``bucket`` are put in order together; the
    buckets before and after are known from one row each.
    """
    keys, b = list(keys), "_state_bucket"
    tagged = df.withColumn(b, bucket)
    inside, order = Window.partitionBy(*keys, b).orderBy(at), Window.partitionBy(*keys).orderBy(b)
    buckets = tagged.groupBy(*keys, b).agg(F.min(at).alias("_first"), *[F.sum(c).alias(f"_all_{c}") for c in changes])
    buckets = buckets.select(*keys, b, F.lead("_first").over(order).alias("_next"), *[
        (F.sum(f"_all_{c}").over(order) - F.col(f"_all_{c}")).alias(f"_before_{c}") for c in changes])
    rows = tagged.withColumn("_until", F.lead(at).over(inside)).withColumns({c: F.sum(c).over(inside) for c in changes})
    return rows.join(buckets, [*keys, b]).select(
        *keys, at, F.coalesce("_until", "_next").alias("until"), *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in changes])
