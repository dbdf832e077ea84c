"""Exact, partition-independent ranking by hash draws.

Splits, fault injection and shuffles order rows by ``(draw, key)`` where
``draw`` is :func:`keelson.functions.columns.hash_draw`.  A global
``row_number`` over that order would funnel every row into one task.  Instead
the draw's high bits cut the key space into ``BUCKETS`` ranges: rows are
counted per range (a result of at most ``BUCKETS`` rows per group), the counts
become offsets, and each row is ranked only inside its own range.  The ranks are
the exact global ranks, computed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**16 ranges of the 32-bit draw: one range holds about n / 65536 rows.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS


def _bucket(draw: Column) -> Column:
    # A null draw sorts after every other row.
    return F.coalesce(F.shiftright(draw, 32 - BUCKET_BITS).cast("int"), F.lit(BUCKETS))


def rank_by_draw(
    df: DataFrame,
    draw_col: str,
    key_cols: str | Sequence[str],
    partition_cols: Sequence[str] = (),
    rank_col: str = "_rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based rank of each row by ``(draw, *keys)`` within ``partition_cols``.

    With ``size_col`` the group's row count is added as well.
    """
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    parts = list(partition_cols)
    b = "_draw_bucket"
    with_b = df.withColumn(b, _bucket(F.col(draw_col)))
    counts = with_b.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w_off = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_bucket_offset", F.coalesce(F.sum("_bucket_rows").over(w_off), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_bucket_rows").over(Window.partitionBy(*parts)))
    offsets = offsets.drop("_bucket_rows")
    # The offsets table has at most BUCKETS rows per partition group, a bound
    # independent of the data size, so it is broadcast to every task.
    joined = with_b.join(F.broadcast(offsets), on=[*parts, b], how="inner")
    order = [F.col(draw_col).asc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    w_in = Window.partitionBy(*parts, b).orderBy(*order)
    ranked = joined.withColumn(rank_col, (F.col("_bucket_offset") + F.row_number().over(w_in) - 1).cast("bigint"))
    return ranked.drop(b, "_bucket_offset")


def kth_smallest(df: DataFrame, k: int, draw_col: str, key_cols: Sequence[str]) -> tuple | None | bool:
    """The ``(draw, *keys)`` tuple of the k-th smallest row, ``None`` for k <= 0, ``True`` if k >= n.

    Only the draw range that holds the k-th row is sorted; the driver receives
    one count per non-empty range and then a single row.
    """
    if k <= 0:
        return None
    b = "_draw_bucket"
    with_b = df.withColumn(b, _bucket(F.col(draw_col)))
    hist = with_b.groupBy(b).agg(F.count(F.lit(1)).alias("n")).orderBy(b).collect()
    total = 0
    for row in hist:
        if total + row["n"] >= k:
            need = k - total
            order = [F.col(draw_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in key_cols]
            w = Window.partitionBy(b).orderBy(*order)
            hit = (
                with_b.where(F.col(b) == row[b])
                .withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == need)
                .select(draw_col, *key_cols)
                .collect()[0]
            )
            return tuple(hit)
        total += row["n"]
    return True


def at_or_below(draw_col: str, key_cols: Sequence[str], threshold: tuple | None | bool) -> Column:
    """Predicate ``(draw, *keys) <= threshold`` in lexicographic order."""
    if threshold is None:
        return F.lit(False)
    if threshold is True:
        return F.lit(True)
    cols = [draw_col, *key_cols]
    cond = F.lit(True)
    # Build from the last column backwards: a < t or (a == t and rest).
    for c, t in reversed(list(zip(cols, threshold))):
        cond = (F.col(c) < F.lit(t)) | ((F.col(c) == F.lit(t)) & cond)
    return F.coalesce(cond, F.lit(False))


def flag_smallest(df: DataFrame, k: int, draw_col: str, key_cols: Sequence[str], flag_col: str) -> DataFrame:
    """Flag the ``min(k, n)`` rows smallest by ``(draw, *keys)``; keys must be unique per row."""
    thr = kth_smallest(df, k, draw_col, key_cols)
    return df.withColumn(flag_col, at_or_below(draw_col, key_cols, thr))


def copy_index(df: DataFrame, key: str, name: str = "_copy") -> DataFrame:
    """Number the copies of rows that share ``key`` 0, 1, ... (copies are identical rows)."""
    w = Window.partitionBy(key).orderBy(F.lit(0))
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def kth_smallest_many(df: DataFrame, wanted: dict[str, tuple[int, str]], key_cols: Sequence[str]) -> dict:
    """:func:`kth_smallest` for several draw columns at once, in two small jobs.

    ``wanted`` maps a name to ``(k, draw_col)``.  One job counts rows per
    (name, draw range) for all names together; a second sorts only the
    boundary range of each name.
    """
    out: dict = {name: None for name, (k, _) in wanted.items() if k <= 0}
    live = {name: spec for name, spec in wanted.items() if spec[0] > 0}
    if not live:
        return out
    b = "_draw_bucket"
    long = None
    for name, (_, draw_col) in live.items():
        part = df.select(F.lit(name).alias("_name"), F.col(draw_col).alias("_draw"), *key_cols)
        long = part if long is None else long.unionByName(part)
    long = long.withColumn(b, _bucket(F.col("_draw")))
    hist = long.groupBy("_name", b).agg(F.count(F.lit(1)).alias("n")).orderBy("_name", b).collect()
    by_name: dict[str, list] = {}
    for row in hist:
        by_name.setdefault(row["_name"], []).append((row[b], row["n"]))
    boundary = {}
    for name, (k, _) in live.items():
        total = 0
        for bucket, n in by_name.get(name, []):
            if total + n >= k:
                boundary[name] = (bucket, k - total)
                break
            total += n
        else:
            out[name] = True
    if boundary:
        cond = F.lit(False)
        for name, (bucket, _) in boundary.items():
            cond = cond | ((F.col("_name") == name) & (F.col(b) == bucket))
        need = F.create_map(*[x for name, (_, k) in boundary.items() for x in (F.lit(name), F.lit(k))])
        order = [F.col("_draw").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in key_cols]
        w = Window.partitionBy("_name").orderBy(*order)
        hits = (long.where(cond).withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == need[F.col("_name")]).select("_name", "_draw", *key_cols).collect())
        for row in hits:
            out[row["_name"]] = tuple(row[1:])
    return out
