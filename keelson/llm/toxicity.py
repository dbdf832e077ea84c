"""Severity of toxic language by cumulative-link ordinal regression.

Features are the words of a text and the beginnings of its longer words, folded
to lower case and hashed; a feature counts once per text.  The features that
differ most between graded texts get one weight each.  All thresholds between
neighbouring grades share these weights: the chance of a grade above ``k`` is
``sigmoid(w . x - threshold_k)``, and the score is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.words import distinct_per_row, list_column, mix, text_bytes, text_chunks, word_hashes, word_spans

# Byte lengths of word beginnings that are features of their own.
STEMS = (4, 5)


@dataclass(frozen=True)
class SeverityModel:
    """Feature hashes in ascending order with their weights, and ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Expected grade of every row of a flat list of distinct feature hashes."""
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        value = np.where(self.features[at] == features, self.weights[at], 0.0)
        total = np.concatenate(([0.0], np.cumsum(value)))
        score = total[offsets[1:]] - total[offsets[:-1]]
        return _sigmoid(score[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and distinct feature hashes per text."""
    rows, hashes = word_hashes(texts, lower=True)
    if not len(hashes):
        return rows, hashes
    offsets, data = text_bytes(texts)
    _, starts, ends = word_spans(offsets, data)
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    padded = np.concatenate((lower, np.zeros(max(STEMS), np.uint8))).astype(np.uint64)
    columns, keep = [hashes], [np.ones(len(hashes), bool)]
    for length in STEMS:
        stem = np.full(len(starts), length, np.uint64)
        for k in range(length):
            stem = (stem << np.uint64(8)) | padded[starts + k]
        columns.append(mix(stem))
        keep.append(ends - starts > length)
    keep = np.stack(keep, 1)
    counts = np.concatenate(([0], np.cumsum(keep.sum(1))))
    return distinct_per_row(counts[rows], np.stack(columns, 1)[keep])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        yield pa.RecordBatch.from_arrays([batch.column("grade"), list_column(*text_features(batch.column("text")))],
                                         ["grade", "features"])


def fit_severity(graded: DataFrame, text_col: str = "text", grade_col: str = "grade", max_rows: int = 20_000,
                 max_features: int = 4_096, penalty: float = 1.0, steps: int = 400) -> SeverityModel:
    """Fit the model on texts with an integer grade, 0 for harmless.

    If more rows are graded, about ``max_rows`` of them, chosen by a hash of the
    text, are used; rows with a null text or grade are not.  Features must occur in three texts; the
    ``max_features`` with the strongest link to the grade get a weight.
    """
    rows = graded.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).where(
        "text is not null and grade is not null")
    share = min(1.0, max_rows / max(1, graded.where(F.col(grade_col).isNotNull()).count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = rows.mapInArrow(_feature_batches, "grade int, features array<bigint>").checkpoint()
    whole = rows.agg(F.count(F.lit(1)), F.avg("grade"), F.stddev_pop("grade"), F.max("grade")).first()
    n, mean, spread, top = whole[0], whole[1] or 0.0, whole[2] or 0.0, whole[3] or 0
    if not n or not spread:  # one grade only: nothing to tell apart
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(max(top, 1), -30.0 if mean else 30.0))
    seen = rows.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("grade").alias("s")).where("n >= 3")
    strength = F.abs(F.col("s") - F.col("n") * mean) / (F.sqrt(F.col("n") * (1 - F.col("n") / (n + 1.0))) * spread)
    chosen = seen.orderBy(strength.desc(), "feature").limit(max_features).select("feature").collect()
    features = np.sort(np.array([r[0] for r in chosen], np.int64).view(np.uint64))
    known = F.array(*[F.lit(int(x)) for x in features.view(np.int64)])
    data = rows.select("grade", F.array_intersect("features", known).alias("features")).toArrow()
    grades = data["grade"].to_numpy()
    lists = data["features"].combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    columns = np.searchsorted(features, lists.values.to_numpy().astype(np.int64).view(np.uint64))
    return _fit(grades, offsets, columns, features, int(top), penalty, steps)


def _fit(grades: np.ndarray, offsets: np.ndarray, columns: np.ndarray, features: np.ndarray, top: int, penalty: float,
         steps: int) -> SeverityModel:
    """Penalised maximum likelihood by gradient steps with per-weight scaling (Adam)."""
    rows = np.repeat(np.arange(len(grades)), np.diff(offsets))
    levels = np.arange(top + 1)
    above = np.clip([(grades > k).mean() for k in levels[:-1]], 1e-6, 1 - 1e-6)
    start = np.maximum.accumulate(-np.log(above / (1 - above)))
    # Thresholds are a first value and positive gaps, so they stay in order.
    params = np.concatenate((np.zeros(len(features)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    size = len(features)
    for step in range(1, steps + 1):
        weights, gaps = params[:size], np.exp(params[size + 1:])
        thresholds = params[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, weights[columns], len(grades))
        over = np.concatenate((np.ones((len(grades), 1)), _sigmoid(score[:, None] - thresholds),
                               np.zeros((len(grades), 1))), 1)
        index = np.arange(len(grades))
        low, high = over[index, grades], over[index, grades + 1]
        chance = np.maximum(low - high, 1e-12)
        by_low, by_high = low * (1 - low) / chance, high * (1 - high) / chance
        slope = by_high - by_low  # of the loss by the score
        by_threshold = np.bincount(grades, by_low, top + 2)[1:top + 1] - np.bincount(grades + 1, by_high, top + 2)[1:top + 1]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate((np.bincount(columns, slope[rows], size) + penalty * weights, tail[:1], tail[1:] * gaps))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params = params - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    gaps = np.exp(params[size + 1:])
    return SeverityModel(features, params[:size], params[size] + np.concatenate(([0.0], np.cumsum(gaps))))


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", out: str = "severity") -> DataFrame:
    """Add the expected grade of every text as ``out``; a null or blank text has grade 0.

    All columns of ``docs`` stay as they are; a column already named ``out`` is replaced.
    """
    kept = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most max_features weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text_col):
            offsets, features = text_features(batch.column(text_col))
            value = np.where(np.diff(offsets) > 0, shared.value.expected(offsets, features), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, out])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(out, T.DoubleType())]))
