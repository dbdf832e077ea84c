"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Longer documents are somewhat more likely
to be taken: within a source the expected number of copies of a document grows
with the logarithm of its length, up to a limit.  The whole copies in that
number are certain.  What is left over, a share between 0 and 1, is the
document's inclusion probability in a sample of fixed size: documents are
ranked by the odds of a random draw divided by the odds of their inclusion
probability, and taken from the top until the source's target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.staging import Stage
from keelson.llm.words import WORD_PATTERN

# Ranks are cut into this many ranges, so that only one range per source has to be sorted.
RANGES = 1 << 12


def _fill(df: DataFrame, total: Column, weight: Column, limit: Column, within: Sequence[str], out: str) -> DataFrame:
    """Share ``total`` by weight, no row above its limit, the excess going to the others by weight.

    The fair level is found in one pass over the rows ordered by limit per weight.
    """
    ratio = F.try_divide(limit, weight)
    rows = df.withColumn("_ratio", F.coalesce(ratio, F.lit(0.0)))
    order = Window.partitionBy(*within).orderBy("_ratio")
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", F.try_divide(total - full, rest))
    level = F.max(F.when(F.col("_level") <= F.col("_ratio") * (1 + 1e-12), F.col("_level"))).over(Window.partitionBy(*within))
    return rows.withColumn(out, F.least(limit, F.coalesce(level * weight, limit))).drop("_ratio", "_level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often the mix takes each document.

    Sources in code-point order, null last, get ``weights`` in turn and share the
    words of the whole table accordingly; no source is taken more than
    ``max_copies`` times, and what it cannot fill goes to the others by weight.
    Returns one row per input row: ``id_col, size`` (words), ``source_size,
    target`` (of its source, in words), ``copies`` and ``taken`` (words taken).
    Runs with one seed agree whatever the partitioning.  Null and blank texts
    have size 0 and are never taken; rows with equal ids are drawn alike.
    """
    stage = Stage(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    sizes = stage.write(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")),
                        "sizes").withColumn("length", F.floor(F.log2(F.col("size") + 1)).cast("int"))

    classes = sizes.groupBy("source", "length").agg(F.sum("size").cast("double").alias("words"))
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("all", F.sum("source_size").over(Window.partitionBy()))
    limit = F.col("source_size") * max_copies
    sources = _fill(sources, F.col("all"), F.when(limit > 0, F.col("weight")).otherwise(0.0), limit, [], "target")
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    classes = classes.alias("c").join(sources.alias("s"), same_source("c", "s")).select("c.*", "source_size", "target")
    classes = _fill(classes, F.col("target"), F.col("words") * (F.col("length") + 1), F.col("words") * max_copies,
                    ["source"], "share")
    expected = F.round(F.coalesce(F.try_divide(F.col("share"), F.col("words")), F.lit(0.0)), 9)
    classes = stage.write(classes.withColumn("whole", F.floor(expected).cast("bigint")).withColumn(
        "odd", expected - F.floor(expected)), "classes")

    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "d.id"), 11) + 0.5) / float(1 << 53)
    odds = (draw / (1 - draw)) * F.try_divide(1 - F.col("odd"), F.col("odd"))
    drawn = sizes.alias("d").join(classes.alias("c"), same_source("d", "c") & (F.col("d.length") == F.col("c.length"))).select(
        "d.id", "d.source", "d.size", "source_size", "target", "whole", odds.alias("rank")).withColumn(
        "range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES).cast("int"))

    # Words still missing per source after the whole copies, and the range of ranks in which they run out.
    certain = classes.groupBy("source").agg((F.max("target") - F.sum(F.col("whole") * F.col("words"))).alias("missing"))
    ranges = drawn.where("range is not null and size > 0").groupBy("source", "range").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    last = (ranges.alias("r").join(certain.alias("n"), same_source("r", "n"))
            .where((F.col("before") < F.col("missing")))
            .groupBy("r.source").agg(F.max("range").alias("last"), F.max(F.col("missing") - F.col("before")).alias("_"),
                                     F.min(F.col("missing") - F.col("before")).alias("left")))
    last = last.drop("_")
    tagged = drawn.alias("d").join(last.alias("l"), same_source("d", "l"), "left").select("d.*", "last", "left")
    inside = Window.partitionBy("source", "range").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = tagged.where(F.col("range") == F.col("last")).withColumn(
        "extra", (F.sum("size").over(inside) - F.col("size") / 2 <= F.col("left")).cast("int"))
    others = tagged.where(~F.coalesce(F.col("range") == F.col("last"), F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("range") < F.col("last"), F.lit(False)).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0)
    return others.unionByName(at_edge).select(
        F.col("id").alias(id_col), "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
        (copies * F.col("size")).cast("bigint").alias("taken"), copies.cast("bigint").alias("copies"))
