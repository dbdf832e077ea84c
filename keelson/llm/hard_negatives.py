"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

A set of anchors is searched against all rows in blocks.  Anchors are taken a
bounded number at a time and sent to every task; each task runs once through
its rows and keeps only the leaders of every anchor, and a window over the
leaders of all tasks makes the selection.  Scores are exact integers, from
float32 matrix products modulo small primes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.residues import Residues, products
from keelson.llm.staging import Stage

# Anchors searched in one run through the table, and scores that a task holds at a time.
ANCHORS_AT_ONCE = 8192
SCORES_AT_ONCE = 1 << 20
# Rows of this squared length or more could have scores beyond 64 bits.
_TOO_LONG = 2.0 ** 62


class Leaders:
    """The ``k`` best candidates of every line: higher scores first, ties by smaller id."""

    def __init__(self, lines: int, k: int):
        self.k = k
        self.line, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(lines, np.iinfo(np.int64).min)  # what a candidate must score to change anything

    def offer(self, line: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(line):
            return
        line, score, ids = (np.concatenate(x) for x in ((self.line, line), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, line))
        line = line[order]
        place = np.arange(len(line)) - np.searchsorted(line, line)
        kept = place < self.k
        self.line, self.score, self.id = line[kept], score[order][kept], ids[order][kept]
        full = place == self.k - 1
        self.least[line[full]] = score[order][full]


def _whole(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors as a matrix of whole numbers, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _blocks(batches: Iterator[pa.RecordBatch], scale: float, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and whole-number vectors of at most ``rows`` rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            matrix = _whole(part.column("vector"), scale)
            fits = np.square(matrix).sum(axis=1) < _TOO_LONG
            yield part.column("id").to_numpy()[fits], part.column("label").to_numpy()[fits], matrix[fits]


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of a whole number, rounded down, without overflow."""
    return score // 100 * percent + score % 100 * percent // 100


def _positives(ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, scale: float, k: int):
    """Leaders among the other rows of each anchor's label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {label: (np.flatnonzero(labels == label), Residues(matrix[labels == label])) for label in np.unique(labels).tolist()}
        best = Leaders(len(ids), k)
        for row_ids, row_labels, rows in _blocks(batches, scale, max(1, SCORES_AT_ONCE // len(ids))):
            for label in np.intersect1d(row_labels, labels).tolist():
                (anchors, left), own = groups[label], row_labels == label
                scores = products(left, Residues(rows[own]))
                a, r = np.nonzero((scores >= best.least[anchors][:, None]) & (ids[anchors][:, None] != row_ids[own]))
                best.offer(anchors[a], scores[a, r], row_ids[own][r])
        yield pa.RecordBatch.from_arrays([pa.array(best.line), pa.array(best.id), pa.array(best.score)], ["line", "id", "score"])
    return run


def _negatives(labels: np.ndarray, matrix: np.ndarray, anchor: np.ndarray, positive_score: np.ndarray, scale: float, k: int,
               low: int, high: int):
    """Leaders, for each pair of an anchor and a positive, among rows of other labels within the pair's bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, best = Residues(matrix), Leaders(len(anchor), k)
        least, most = -_percent(-positive_score, low), _percent(positive_score, high)
        # Pairs are sorted by anchor; those at the same place of their anchor are compared together.
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        turns = [np.flatnonzero(place == p) for p in range(int(place.max(initial=-1)) + 1)]
        for row_ids, row_labels, rows in _blocks(batches, scale, max(1, SCORES_AT_ONCE // len(labels))):
            scores = products(left, Residues(rows))
            other = labels[:, None] != row_labels
            for pairs in turns:
                own = scores if len(pairs) == len(labels) else scores[anchor[pairs]]
                fits = own >= np.maximum(least, best.least)[pairs][:, None]
                fits &= own <= most[pairs][:, None]
                fits &= other if len(pairs) == len(labels) else other[anchor[pairs]]
                p, r = np.nonzero(fits)
                best.offer(pairs[p], own[p, r], row_ids[r])
        yield pa.RecordBatch.from_arrays([pa.array(best.line), pa.array(best.id), pa.array(best.score)], ["line", "id", "score"])
    return run


def _select(leaders: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every line over all tasks, numbered from 1."""
    order = Window.partitionBy("line").orderBy(F.desc("score"), "id")
    return leaders.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: float = 256.0, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels with ``low`` to ``high`` percent of the positive's score.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``;
    ``is_anchor`` is a condition on them.  A component x counts as
    ``floor(scale * x)`` and a score is the inner product of two such vectors.
    An anchor's positives are its ``positives`` best-scoring other rows of the
    same label.  Ties go to the smaller id.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, with a null or non-finite component,
    or longer than 2**31 after scaling take no part.  A shorter vector counts as
    filled up with zeros.  Rows that repeat an id are candidates of their own,
    but never for an anchor of that id; of anchors with one id, the one with
    the least label and vector is searched.  An empty table gives no rows.
    """
    spark, stage = vectors.sparkSession, Stage(vectors.sparkSession, "hard-negatives")
    spoilt = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~spoilt)
    columns = [F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector")]
    rows, anchors = usable.select(*columns), usable.where(is_anchor).select(*columns)
    turns = -(-anchors.count() // ANCHORS_AT_ONCE)
    paths = []
    for turn in range(turns):
        # At most about ANCHORS_AT_ONCE anchors come to the driver at a time.
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).orderBy("id", "label", "vector").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels, matrix = next(_blocks(iter(own.to_batches()), scale, own.num_rows))
        ids, first = np.unique(ids, return_index=True)
        labels, matrix = labels[first], matrix[first]
        found = _select(rows.mapInArrow(_positives(ids, labels, matrix, scale, positives), "line bigint, id bigint, score bigint"), positives)
        found = found.orderBy("line", "rank").toArrow()
        anchor, positive_id, positive_score = (found.column(c).to_numpy() for c in ("line", "id", "score"))
        leaders = rows.mapInArrow(_negatives(labels, matrix, anchor, positive_score, scale, negatives, low, high),
                                  "line bigint, id bigint, score bigint")
        pairs = spark.createDataFrame(pa.table({"line": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive_id,
                                                "positive_score": positive_score}))
        chosen = _select(leaders, negatives).join(F.broadcast(pairs), "line").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        stage.write(chosen, f"anchors-{turn}")
        paths.append(stage.path(f"anchors-{turn}"))
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
