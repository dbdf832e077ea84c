"""Support-vector classifiers for many settings and folds at once.

Every model minimises ``|w|^2 / 2 + C * sum(max(0, 1 - y f(x))^2)`` by Newton
steps.  A step needs a few sums over the rows within each model's margin, so one
pass over the table serves all models: tasks work on blocks of rows, the sums
are combined in a tree, and only they reach the driver.  The radial kernel is
replaced by random Fourier features, so its models are linear ones too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOURIER_FEATURES = 200
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Model:
    """A setting (``gamma`` is None for the linear kernel) with the scaling of its training rows; ``fold`` is left out of them."""

    c: float
    gamma: float | None
    fold: int
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """Scaled, mapped rows with a last column of ones."""
        x = (x - self.means) / self.deviations
        if self.gamma is not None:
            draw = np.random.default_rng(0)
            turns = draw.normal(0.0, math.sqrt(2 * self.gamma), (x.shape[1], FOURIER_FEATURES))
            x = np.cos(x @ turns + draw.uniform(0, 2 * math.pi, FOURIER_FEATURES)) * math.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack((x, np.ones(len(x))))


def scalings(df: DataFrame, features: Sequence[str], folds: int) -> dict[int, tuple[tuple[float, ...], tuple[float, ...]]]:
    """Means and population deviations without each fold, and of all rows under -1; a constant feature has deviation 1."""
    outside = {f: F.lit(True) if f < 0 else F.col("fold") != f for f in range(-1, folds)}
    row = df.agg(*[g(F.when(cond, F.col(c).cast("double"))).alias(f"{name}_{f}_{c}") for f, cond in outside.items() for c in features
                   for name, g in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    return {f: (tuple(row[f"mean_{f}_{c}"] or 0.0 for c in features), tuple(row[f"dev_{f}_{c}"] or 1.0 for c in features)) for f in outside}


def row_blocks(df: DataFrame, features: Sequence[str], label: str) -> RDD:
    """Blocks ``(features, +1 or -1, fold)`` of the rows as arrays, kept for repeated passes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.slice(at, _BLOCK_ROWS).columns]
                yield pa.RecordBatch.from_pylist([{"block": np.column_stack(columns).astype("<f8").tobytes()}])

    rows = df.select(*[F.col(c).cast("double") for c in features], F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("_y"),
                     F.col("fold").cast("double"))
    width = len(features) + 2

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block = np.frombuffer(row["block"], "<f8").reshape(-1, width)
        return block[:, :-2], block[:, -2], block[:, -1]

    return rows.mapInArrow(pack, "block binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _total(blocks: RDD, sums) -> list:
    """Add up lists of arrays over all blocks, in a tree."""
    return blocks.map(sums).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])


def fit_models(blocks: RDD, models: Sequence[Model], steps: int = 40, tolerance: float = 1e-6) -> list[np.ndarray]:
    """Weights of every model; each step is one pass over the rows for all models that are not done."""
    width = len(models[0].means)
    sizes = [(width if m.gamma is None else FOURIER_FEATURES) + 1 for m in models]
    weights = [np.zeros(n) for n in sizes]
    accepted, reached = list(weights), [math.inf] * len(models)
    pending = list(range(len(models)))
    for _ in range(steps):
        current = [(models[i], weights[i]) for i in pending]

        def sums(block: tuple) -> list:
            x, y, fold = block
            out = []
            for model, w in current:
                rows = fold != model.fold
                z, labels = model.inputs(x[rows]), y[rows]
                slack = 1 - labels * (z @ w)
                inside = slack > 0
                z = z[inside]
                out += [z.T @ z, labels[inside] @ z, np.square(slack[inside]).sum()]
            return out

        totals, done = _total(blocks, sums), set()
        for place, i in enumerate(pending):
            products, targets, loss = totals[3 * place:3 * place + 3]
            penalty = np.ones(sizes[i])
            penalty[-1] = 1e-9  # the intercept is free
            objective = penalty @ np.square(weights[i]) / 2 + models[i].c * loss
            if objective > reached[i]:  # the step went too far
                weights[i] = (weights[i] + accepted[i]) / 2
                if np.abs(weights[i] - accepted[i]).max() < tolerance:
                    done.add(i)
                continue
            accepted[i], reached[i] = weights[i], objective
            weights[i] = np.linalg.solve(np.diag(penalty / (2 * models[i].c)) + products, targets)
            if np.abs(weights[i] - accepted[i]).max() < tolerance:
                done.add(i)
        pending = [i for i in pending if i not in done]
        if not pending:
            break
    return accepted


def fold_accuracy(blocks: RDD, models: Sequence[Model], weights: Sequence[np.ndarray]) -> list[float]:
    """Share of right predictions on the rows of each model's own fold."""
    pairs = list(zip(models, weights))

    def sums(block: tuple) -> list:
        x, y, fold = block
        hits = [(model.inputs(x[fold == model.fold]) @ w > 0) == (y[fold == model.fold] > 0) for model, w in pairs]
        return [np.array([h.sum(), len(h)]) for h in hits]

    return [right / max(1, n) for right, n in _total(blocks, sums)]


def predict_classes(df: DataFrame, features: Sequence[str], model: Model, weights: np.ndarray, keep: Sequence[str],
                    out: str = "predicted") -> DataFrame:
    """The columns ``keep`` and the predicted class, 0 or 1, of every row."""
    def predict(frames: Iterator) -> Iterator:
        for frame in frames:
            score = model.inputs(frame[list(features)].to_numpy(float)) @ weights
            yield frame[list(keep)].assign(**{out: (score > 0).astype("int32")})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
    return df.select(*keep, *features).mapInPandas(predict, f"{kept}, `{out}` int")
