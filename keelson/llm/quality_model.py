"""Text quality by regularised quadratic discriminant analysis.

Every text is described by a few statistics, transformed so that good texts
form one compact cloud.  Each class gets a mean and a covariance from moments
that Spark adds up over all labelled texts; the covariance is shrunk towards
its own diagonal.  A text's score compares its log densities under the two
classes, from Mahalanobis distances by the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.words import text_bytes, text_chunks, word_hashes, word_spans

STATISTICS = ("upper", "symbols", "marks", "repeats", "variety", "word_length", "length_spread", "digits")
_SYMBOLS = b"#*$%&|<>!{}[]\\^~_=+@/"
_MARKS = b".,;:?"


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words has only zeros.

    Shares are taken per word and compressed by a logarithm, so one odd word in
    a short text weighs little and a text full of them stands far out.
    """
    offsets, data = text_bytes(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    if not len(data):
        return out
    rows, starts, ends = word_spans(offsets, data)
    _, hashes = word_hashes(texts)
    count = np.diff(rows)
    n = np.maximum(count, 1)

    def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    in_set = lambda letters: np.isin(np.arange(256), np.frombuffer(letters, np.uint8))[data]
    capitals = (data >= 65) & (data <= 90)
    length = (ends - starts).astype(np.float64)
    row = np.repeat(np.arange(len(texts)), count)
    repeated = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])))
    # Ten words of ordinary length steady the statistics of very short texts.
    mean = (per_row(length, rows) + 70.0) / (count + 10.0)
    spread = np.sqrt(np.maximum((per_row(length ** 2, rows) + 650.0) / (count + 10.0) - mean ** 2, 0))
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())])
    share = lambda x: np.log((x + 0.5) / (n + 10.0))
    columns = (share(per_row(capitals, offsets)), share(per_row(in_set(_SYMBOLS), offsets)),
               share(per_row(in_set(_MARKS), offsets)), share(per_row(repeated, rows)), np.log(distinct + 10.0) / np.log(count + 10.0),
               np.log1p(mean), np.log1p(spread), share(per_row((data >= 48) & (data <= 57), offsets)))
    out[:] = np.stack(columns, 1)
    out[count == 0] = 0.0
    return out


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 poor, 1 good): mean, Cholesky factor of the covariance, and log of its share."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    log_shares: tuple[float, float]

    def log_density(self, x: np.ndarray, label: int) -> np.ndarray:
        factor = self.factors[label]
        z = np.linalg.solve(factor, (x - self.means[label]).T)
        return self.log_shares[label] - 0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum()

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1."""
        return 0.5 * (1 + np.tanh(0.5 * (self.log_density(x, 1) - self.log_density(x, 0))))


def describe_texts(docs: DataFrame, text_col: str = "text", out: str = "statistics") -> DataFrame:
    """The columns of ``docs`` with the text replaced by its ``STATISTICS``, an array column named ``out``."""
    kept = [c for c in docs.columns if c not in (text_col, out)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_text"):
            x = text_statistics(batch.column("_text"))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], out])

    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    return rows.mapInArrow(describe, T.StructType([*rows.schema.fields[:-1], T.StructField(out, T.ArrayType(T.DoubleType()))]))


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: number of texts, sums of the statistics and of their products; blank texts, all zeros, are left out."""
    size = 1 + len(STATISTICS)
    total = np.zeros((2, size, size))
    for batch in batches:
        x, label = _matrix(batch.column("statistics")), batch.column("label").to_numpy()
        x, label = np.concatenate((np.ones((len(x), 1)), x), 1)[x.any(axis=1)], label[x.any(axis=1)]
        for k in (0, 1):
            total[k] += x[label == k].T @ x[label == k]
    yield pa.RecordBatch.from_pydict({"label": [0, 1], "moments": list(total.reshape(2, -1))},
                                     pa.schema([("label", pa.int32()), ("moments", pa.list_(pa.float64()))]))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", shrinkage: float = 0.1) -> QualityModel:
    """Fit the discriminant on all texts labelled 0 or 1; see :func:`fit_statistics`."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("label in (0, 1)")
    return fit_statistics(describe_texts(rows), shrinkage)


def fit_statistics(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit the discriminant on rows of ``statistics`` with a ``label`` of 0 or 1.

    Null and blank texts and rows without a label are left out.

    ``shrinkage`` is the weight of the diagonal in a class's covariance; a class
    with few texts leans more on the other one's spread, and a class without
    texts gets the mean of all texts and a wide spread.
    """
    rows = labelled.select("statistics", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    parts = rows.mapInArrow(_moments, "label int, moments array<double>").select("label", F.posexplode("moments"))
    sums = parts.groupBy("label", "pos").agg(F.sum("col").alias("v")).collect()
    size = 1 + len(STATISTICS)
    total = np.zeros((2, size * size))
    for label, at, value in sums:
        total[label, at] = value
    total = total.reshape(2, size, size)
    everyone = total.sum(axis=0)
    n = max(everyone[0, 0], 1.0)
    centre = everyone[0, 1:] / n
    common = everyone[1:, 1:] / n - np.outer(centre, centre)
    means, factors, shares = [], [], []
    for k in (0, 1):
        own = total[k, 0, 0]
        mean = total[k, 0, 1:] / own if own else centre
        spread = total[k, 1:, 1:] / own - np.outer(mean, mean) if own else common
        trust = own / (own + 2.0 * size)
        spread = trust * spread + (1 - trust) * common
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-3 * np.eye(size - 1)
        means.append(mean)
        factors.append(np.linalg.cholesky(spread))
        shares.append(float(np.log((own + 1) / (n + 2))))
    return QualityModel(tuple(means), tuple(factors), tuple(shares))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the chance of good quality as ``out``, from 0 to 1; a null or blank text scores 0.

    All columns of ``docs`` stay as they are; a column already named ``out`` is replaced.
    """
    kept = docs.drop(out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text_col):
            x = text_statistics(batch.column(text_col))
            value = np.where(x.any(axis=1), model.score(x), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, out])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(out, T.DoubleType())]))


def score_statistics(described: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """As :func:`score_quality`, for rows that hold the ``statistics`` of their texts instead, which the score replaces."""
    kept = described.select(*[c for c in described.columns if c not in ("statistics", out)], "statistics")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("statistics"))
            value = np.where(x.any(axis=1), model.score(x), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(value)], [*batch.schema.names[:-1], out])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields[:-1], T.StructField(out, T.DoubleType())]))
