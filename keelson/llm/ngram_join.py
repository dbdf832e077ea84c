"""Documents whose sets of word 5-grams overlap: an exact Jaccard self-join and its components.

The join is size-aware.  Shingles are ordered from rare to frequent, and two
sets that are similar enough must meet in the first part (the prefix) of both:

* small sets meet in at least two prefix shingles, so each lists the pairs of
  its prefix shingles and equal pairs are matched;
* as soon as a large set takes part, the inverted lists of single prefix
  shingles are scanned instead.

The boundary between small and large is the size with the lowest estimated
cost, counted in listed pairs and compared list entries.

Three steps keep hot groups linear.  Equal sets are one node from the start.
In every list, all members are first compared with the most central one only.
Members linked with the same centre are connected, so only the others are then
compared with each other, under bounds on size, position and shared shingles
that no similar pair can break.  So no link between different components is
lost, and no group of copies is multiplied out.

Frequencies need not be counted for the whole corpus.  Every set first sends a
sketch of its 32 smallest shingle hashes; documents with too many entries
that no other sketch has cannot be similar to any document (for sets above 32
shingles: with a chance of less than one in ten million for a pair right at
the threshold) and take no further part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.staging import Stage
from keelson.llm.words import distinct_per_row, list_column, mix, shingles, text_chunks, word_hashes

SKETCH = 32
# Sets above the sketch size with 75% similarity share 24 of 32 entries on average; fewer than
# 10 in 1 case of 30 million.  The share scales with the threshold.
SKETCH_NEED = 10
BOUNDARIES = (0, 8, 16, 32)


def _document_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets and sorted distinct shingles per row, and a digest of each row's whole set."""
    offsets, values = distinct_per_row(*shingles(*word_hashes(batch.column("text"), lower=True), width))
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)))
    sizes = np.diff(offsets).astype(np.uint64)
    return offsets, values, mix(running[offsets[1:]] - running[offsets[:-1]] + sizes * np.uint64(0x9E3779B97F4A7C15))


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            offsets, values, digest = _document_sets(batch, width)
            sizes = np.diff(offsets)
            kept = np.minimum(sizes, SKETCH)
            out = np.concatenate(([0], np.cumsum(kept)))
            take = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(digest.view(np.int64)), list_column(out, values[take])],
                ["id", "n", "node", "sketch"])
    return run


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            offsets, values, digest = _document_sets(batch, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest.view(np.int64)), pa.array(np.diff(offsets)), list_column(offsets, values)],
                ["node", "n", "tokens"])
    return run


def _ceil_div(top: Column, bottom: int) -> Column:
    return F.floor((top + F.lit(bottom - 1)) / F.lit(bottom)).cast("bigint")


def _pair_need(a: Column, b: Column, percent: int) -> Column:
    """Smallest intersection with which sets of these sizes are similar enough."""
    return _ceil_div((a + b) * F.lit(percent), 100 + percent)


def _by_rarity(tokens: DataFrame) -> DataFrame:
    """Per node, its tokens that other nodes have too, rarest first, as ``ordered``."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    return tokens.join(counts, "token").groupBy("node", "n").agg(
        F.array_sort(F.collect_list(F.struct("c", "token"))).alias("ordered"))


def _candidates(sketches: DataFrame, percent: int) -> DataFrame:
    """Nodes that have enough of their sketch in common with others to be similar to one of them."""
    entries = sketches.where("n > 0").select("node", "n", F.explode("sketch").alias("token")).distinct()
    n, size = F.col("n"), F.least(F.col("n"), F.lit(SKETCH))
    # A set that is its own sketch can have a larger partner, whose sketch lacks some of the shared shingles.
    largest = F.floor(n * 100 / percent).cast("bigint")
    small = F.least(_ceil_div(n * percent, 100), _pair_need(n, largest, percent) - F.greatest(largest - SKETCH, F.lit(0)))
    need = F.when(n <= SKETCH, small).otherwise(max(1, SKETCH_NEED * percent // 75))
    alone = size - F.size("ordered")
    return _by_rarity(entries).where(alone <= size - need).select("node")


def _boundary(prefixes: DataFrame, entries: DataFrame, percent: int) -> int:
    """The set size up to which listing pairs of shingles costs less than scanning lists."""
    smalls = [F.sum(F.when(F.col("n") <= b, 1.0).otherwise(0.0)).alias(f"s{b}") for b in BOUNDARIES]
    lists = entries.groupBy("key").agg(F.count(F.lit(1)).cast("double").alias("len"), *smalls)
    scans = lists.agg(*[F.sum((F.col("len") * F.col("len") - F.col(f"s{b}") * F.col(f"s{b}")) / 2) for b in BOUNDARIES]).first()
    size = F.size("prefix").cast("double") + 1
    listed = prefixes.agg(*[F.sum(F.when(F.col("n") <= b, size * (size - 1) / 2)) for b in BOUNDARIES]).first()
    costs = [(scan or 0.0) + (pairs or 0.0) for scan, pairs in zip(scans, listed)]
    return BOUNDARIES[costs.index(min(costs))]


def _meeting_places(sets: DataFrame, stage: Stage, percent: int) -> DataFrame:
    """Rows ``key, paired, node, n, shared, position, large``: where similar sets are bound to meet."""
    n, shared = F.col("n"), F.col("shared")
    spare = n - _ceil_div(n * percent, 100)  # shingles that a similar set may lack
    ordered = _by_rarity(sets.select("node", "n", F.explode("tokens").alias("token"))).withColumn(
        "shared", F.size("ordered").cast("bigint")).where(shared * 100 >= n * percent)
    tokens = F.transform("ordered", lambda x: x["token"])
    prefixes = stage.write(ordered.select(
        "node", "n", "shared",
        F.slice(tokens, F.lit(1), F.greatest(spare + 1 - (n - shared), F.lit(0)).cast("int")).alias("prefix"),
        F.slice(tokens, F.lit(1), F.greatest(spare + 2 - (n - shared), F.lit(0)).cast("int")).alias("longer")),
        "prefixes")
    entries = prefixes.select("node", "n", "shared", F.posexplode("prefix").alias("position", "key")).withColumn(
        "position", F.col("position") + n - shared)
    boundary = _boundary(prefixes, entries, percent)
    singles = entries.select("key", F.lit(False).alias("paired"), "node", "n", "shared", "position",
                             (n > boundary).alias("large"))
    pairs = F.flatten(F.transform("longer", lambda x, i: F.transform(
        F.slice("longer", i + 2, F.size("longer")), lambda y: F.xxhash64(x, y))))
    small = prefixes.where(n <= boundary).select(
        F.explode(pairs).alias("key"), F.lit(True).alias("paired"), "node", "n", "shared",
        F.lit(0).cast("bigint").alias("position"), F.lit(False).alias("large"))
    return singles.unionByName(small)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose whole sets are similar enough."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"t_{x}"))
    common = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent).select(*pairs.columns))


def _pairs_with_centre(places: DataFrame, percent: int) -> DataFrame:
    """Each member of a list with the list's most central member: the one that shares most of its shingles."""
    centre = places.groupBy("paired", "key").agg(
        F.max(F.struct((F.col("shared") / F.col("n")).alias("share"), "node", "n", "shared")).alias("c"),
        F.count(F.lit(1)).alias("members"), F.max("large").alias("any_large"))
    centre = centre.where("members > 1 and (paired or any_large)")
    need = _pair_need(F.col("n"), F.col("c.n"), percent)
    return (places.join(centre, ["paired", "key"]).where(F.col("node") != F.col("c.node"))
            .where(F.least("shared", "c.shared") >= need)
            .select(F.col("node").alias("a"), F.col("c.node").alias("b"), F.col("c.share").alias("share")).distinct())


def _pairs_across(places: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Members of one list that could be similar and are not known to be connected.

    Two members are known to be connected if the most central node that each is
    linked with, or is itself, is the same.
    """
    centres = links.groupBy("a").agg(F.max(F.struct("share", "b")).alias("best"))
    centres = centres.select(F.col("a").alias("node"), "best")
    own = F.struct((F.col("shared") / F.col("n")).alias("share"), F.col("node").alias("b"))
    labelled = places.join(centres, "node", "left").withColumn(
        "component", F.greatest(F.coalesce("best", own), own)["b"]).drop("best")
    mixed = labelled.groupBy("paired", "key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("paired", "key")
    labelled = labelled.join(mixed, ["paired", "key"])
    # The smaller set of a pair must hold the shared shingle early enough for a partner of at least its own size.
    n = F.col("n")
    early = labelled.where(F.col("paired") | (F.col("position") + _pair_need(n, n, percent) <= n))
    x, y = early.alias("x"), labelled.alias("y")
    need = _pair_need(F.col("x.n"), F.col("y.n"), percent)
    fits = ((F.col("x.paired") == F.col("y.paired")) & (F.col("x.key") == F.col("y.key"))
            & (F.col("x.component") != F.col("y.component"))
            & ((F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.node") < F.col("y.node"))))
            & (F.col("x.paired") | F.col("x.large") | F.col("y.large"))
            & (F.col("x.position") + need <= F.col("x.n")) & (F.col("y.position") + need <= F.col("y.n"))
            & (F.col("x.shared") >= need) & (F.col("y.shared") >= need))
    return x.join(y, fits).select(F.least("x.node", "y.node").alias("a"),
                                  F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                      width: int = 5) -> DataFrame:
    """Group documents connected by links of Jaccard similarity of at least ``percent`` / 100.

    Returns ``id_col, n_shingles, component_id``, one row per input row.
    ``component_id`` is the smallest id reachable by links.  Letters A-Z are
    folded to lower case.  A text with fewer than ``width`` words is one shingle;
    a text that is null or has no word has none and is linked with nothing.
    Rows with equal texts are always linked; a row with a null id can be linked
    but never names a component (its ``component_id`` is null if all of its
    component's ids are null).  Other columns of ``docs`` are ignored.
    """
    stage = Stage(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stage.write(texts.mapInArrow(
        _sketch_batches(width), f"id {id_type}, n bigint, node bigint, sketch array<bigint>"), "sketches")
    rows = sketches.select("id", "n", "node")

    candidates = stage.write(_candidates(sketches, percent), "candidates")
    # One row's text stands for all rows with its set.
    chosen = rows.join(candidates, "node").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct()
    sets = texts.join(chosen, "id").mapInArrow(_set_batches(width), "node bigint, n bigint, tokens array<bigint>")
    sets = stage.write(sets.dropDuplicates(["node"]), "sets")

    places = stage.write(_meeting_places(sets, stage, percent), "places")
    links = stage.write(_similar(_pairs_with_centre(places, percent), sets, percent), "links")
    more = _similar(_pairs_across(places, links, percent), sets, percent)
    components = connected_components(links.select("a", "b").unionByName(more), stage)

    labelled = rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
