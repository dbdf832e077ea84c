"""As-of lookups: the last fact at or before each probe row, per key, in order.

Facts and probes are unioned into one timeline.  A running ``last(ignorenulls)``
window carries each fact forward.  With a ``bucket`` expression the window is
partitioned by ``(keys, bucket)`` so a hot key is spread over many tasks; the
last fact of every earlier bucket is then carried in from a per-bucket summary
(one row per key and bucket), so the result is the same as one long window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` at or before each row in ``order`` within ``keys``."""
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    b = "_asof_bucket"
    tagged = df.withColumn(b, bucket)
    w_in = Window.partitionBy(*keys, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    inside = tagged.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    summary = tagged.where(F.col(value).isNotNull()).groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.struct(*order_cols)).alias("_last"))
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    # Every (key, bucket) of the timeline needs the carry of the buckets before it,
    # including buckets without facts; they are joined in from a distinct list.
    buckets = tagged.select(*keys, b).distinct()
    allb = buckets.join(summary.select(*keys, b, "_last"), [*keys, b], "left")
    allb = allb.withColumn("_carry", F.last("_last", ignorenulls=True).over(w_prev)).drop("_last")
    joined = inside.join(allb, [*keys, b], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_in", "_carry", b)
