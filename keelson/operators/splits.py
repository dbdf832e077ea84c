"""Seeded splits, folds, shards and minibatches that do not depend on partitioning.

Every row's draw is a hash of ``seed:purpose:key``; ranks by ``(draw, key)``
come from :mod:`keelson.functions.draws`, which ranks inside draw ranges in
parallel instead of in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import file_slice, hash_draw, slice_filter
from keelson.functions.draws import at_or_below, kth_smallest, rank_by_draw
from keelson.sources.sinks import global_order_rank


def random_split(df: DataFrame, key: str, seed: int = 0, test_size: float = 0.2, purpose: str = "split") -> DataFrame:
    """``split`` = 'test' for the ``ceil(test_size * n)`` rows smallest by ``(draw, key)``, else 'train'."""
    n = df.count()
    k = math.ceil(Fraction(str(test_size)) * n)
    d = df.withColumn("_draw", hash_draw(seed, purpose, key))
    thr = kth_smallest(d, k, "_draw", [key])
    return d.withColumn("split", F.when(at_or_below("_draw", [key], thr), "test").otherwise("train")).drop("_draw")


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 0, test_share: float = 0.2,
                     valid_share: float = 0.25, purpose: str = "stratify") -> DataFrame:
    """Per class: the first ``round(test_share * n_c)`` rows by draw are test, the next
    ``round(valid_share * m_c)`` of the remaining ``m_c`` are valid, the rest train (halves round up)."""
    d = df.withColumn("_draw", hash_draw(seed, purpose, key))
    r = rank_by_draw(d, "_draw", key, [label], rank_col="_r", size_col="_n")
    t = Fraction(str(test_share))
    v = Fraction(str(valid_share))
    # round-half-up of a share of an integer count, in exact integer arithmetic
    n_test = F.floor((F.col("_n") * t.numerator * 2 + t.denominator) / F.lit(2 * t.denominator))
    m = F.col("_n") - n_test
    n_valid = F.floor((m * v.numerator * 2 + v.denominator) / F.lit(2 * v.denominator))
    split = F.when(F.col("_r") < n_test, "test").when(F.col("_r") < n_test + n_valid, "valid").otherwise("train")
    return r.withColumn("split", split).drop("_draw", "_r", "_n")


def holdout_split(df: DataFrame, key: str, label: str, seed: int = 0, test_share: float = 0.25,
                  purpose: str = "stratify") -> DataFrame:
    """One stratified holdout: the first ``round(test_share * n_c)`` rows of each class are test."""
    return stratified_split(df, key, label, seed, test_share, 0.0, purpose)


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 0, purpose: str = "fold") -> DataFrame:
    """``fold`` = rank within the class by ``(draw, key)`` modulo ``k``."""
    d = df.withColumn("_draw", hash_draw(seed, purpose, key))
    r = rank_by_draw(d, "_draw", key, [label], rank_col="_r")
    return r.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_draw", "_r")


def temporal_split(df: DataFrame, train: str, test: str, source_col: str = "source_file") -> DataFrame:
    """'train' for rows of one slice, 'test' for rows of a later one; other rows are left out."""
    s = file_slice(source_col)
    return df.where(slice_filter([train, test], source_col)).withColumn("split", F.when(s == train, "train").otherwise("test"))


def training_window(df: DataFrame, as_of: str, n_slices: int | None = 2, source_col: str = "source_file") -> DataFrame:
    """Rows of slices ``s`` with ``as_of - n_slices < s <= as_of`` (every slice up to ``as_of`` if None)."""
    top = int(as_of)
    if n_slices is None:
        cond = file_slice(source_col).try_cast("int") <= top
    else:
        cond = slice_filter([f"{s:02d}" for s in range(max(0, top - n_slices + 1), top + 1)], source_col)
    return df.withColumn("slice", file_slice(source_col)).where(cond)


def shard_batches(df: DataFrame, key: str, replicas: int = 2, batch_size: int = 32, seed: int = 0,
                  epochs: Sequence[int] = (0, 1)) -> DataFrame:
    """Per epoch, shuffle rows into ``replicas`` equal, disjoint shards cut into full batches.

    The epoch number is the draw's purpose, so each epoch reshuffles.  Rows past
    ``replicas * floor(n / replicas)`` and rows of an incomplete last batch are dropped.
    """
    rows = df.select(key).withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    # The purpose is the epoch: the text hashed is 'seed:epoch:key'.
    text = F.concat_ws(":", F.lit(str(seed)), F.col("epoch").cast("string"), F.col(key).cast("string"))
    rows = rows.withColumn("_draw", F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"))
    r = rank_by_draw(rows, "_draw", key, ["epoch"], rank_col="_r", size_col="_n")
    per_shard = F.floor(F.col("_n") / replicas)
    position = F.floor(F.col("_r") / replicas)
    out = r.select(
        F.col("epoch").cast("int").alias("epoch"), key,
        (F.col("_r") % replicas).cast("int").alias("shard"),
        F.floor(position / batch_size).cast("int").alias("batch"),
        position.cast("int").alias("position"),
        per_shard.alias("_per_shard"), "_r",
    )
    full_batches = F.floor(F.col("_per_shard") / batch_size)
    kept = out.where((F.col("_r") < F.col("_per_shard") * replicas) & (F.col("batch") < full_batches))
    return kept.drop("_per_shard", "_r")


def sample_minibatch(df: DataFrame, key: str, local_batch: int = 32, shards: int = 4, seed: int = 0,
                     step: int = 0) -> DataFrame:
    """Draw ``local_batch * shards`` rows with replacement (index = hash draw mod n) and cut into shards.

    Rows are indexed by key order with a parallel rank; the draws table has
    ``local_batch * shards`` rows, a parameter, so it is broadcast to the join.
    """
    n = df.count()
    indexed = global_order_rank(df.select(key), [key], F.col(key), rank_col="_idx", n_rows=n)
    spark = df.sparkSession
    total = local_batch * shards
    draws = spark.range(total).select(F.col("id").cast("int").alias("draw"))
    draws = draws.withColumn("_idx", hash_draw(seed, str(step), F.col("draw")) % F.lit(n)).withColumn(
        "shard", (F.col("draw") / local_batch).cast("int"))
    joined = indexed.join(F.broadcast(draws), "_idx")
    return joined.select("draw", "shard", key).orderBy("draw")
