"""Event-table aggregates: grouped summaries, the paid-event rate and top-k by latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def paid_event_rate(spend: Column) -> Column:
    """Rows with positive spend over all rows of the group (a null spend counts as unpaid).

    Its partial state is the pair (paid rows, all rows), merged map-side by the
    hash aggregate before the shuffle.
    """
    return F.count_if(spend > 0) / F.count(F.lit(1))


def group_summary(df: DataFrame, key: str = "region") -> DataFrame:
    """Events, mean latency, total spend and paid-event rate per key; null is its own group."""
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.sum(F.col("spend_usd").cast("double")).alias("total_spend"),
        paid_event_rate(F.col("spend_usd")).cast("double").alias("paid_event_rate"),
    )
    return out.orderBy(F.col("events").desc(), F.col(key).asc_nulls_last())


def slowest(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` rows with the highest latency (nulls last, ties by event id), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge, so
    only ``k`` rows per task are shuffled.
    """
    top = df.orderBy(F.col("latency_ms").desc_nulls_last(), F.col("event_id").asc()).limit(k)
    w = Window.orderBy(F.col("latency_ms").desc_nulls_last(), F.col("event_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "event_id", "event_ts", "region", "event_type", "latency_ms",
    )
