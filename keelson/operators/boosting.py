"""Boosted trees over counted cells: one pass over the rows, however many trees and trials follow.

Every feature is cut into a few quantile bins, and one aggregate counts the rows
of each class in every combination of bins.  Trees that split at bin edges need
nothing else, and the number of cells has a fixed bound whatever the number of
rows, so the counts are sent to all tasks and every trial of a search is a task
of its own.  Each round adds one tree to the stored margins of the cells, which
gives a validation curve and lets a trial stop early.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells over all features; with six features, each has nine quantile bins and one for nulls.
MAX_CELLS = 1 << 20


@dataclass
class Tree:
    """Per inner node, level by level, the feature and the last bin that goes left; then the leaves' values."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        flat, starts, node = bins.ravel(), np.arange(len(bins)) * bins.shape[1], np.zeros(len(bins), np.int64)
        for _ in range(len(self.values).bit_length() - 1):
            node = 2 * node + 1 + (flat[starts + self.features[node]] > self.cuts[node])
        return node - len(self.features)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        return self.values[self.leaves(bins)] if len(bins) else np.zeros(0)


def quantile_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Inner bin edges of each feature, as many as the bound on cells allows."""
    bins = int(MAX_CELLS ** (1 / len(features)) + 1e-9) - 1
    shares = [k / bins for k in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in features]).first()
    return {c: sorted(set(row[c] or [])) for c in features}


def bin_columns(edges: dict[str, list[float]]) -> list[Column]:
    """The bin of each feature: 0 for null, else 1 and the number of edges below the value."""
    def one(name: str, cuts: list[float]) -> Column:
        above = F.lit(1)
        for cut in cuts:
            above = above + (F.col(name) > cut).cast("int")
        return F.coalesce(above, F.lit(0)).alias(name)
    return [one(name, cuts) for name, cuts in edges.items()]


def count_cells(df: DataFrame, edges: dict[str, list[float]], label: str, is_valid: Column | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bins of every occupied cell, and its rows by class: negative and positive to fit, then to validate."""
    valid = F.lit(False) if is_valid is None else is_valid
    binned = df.select(*bin_columns(edges), (F.col(label) == 1).alias("_positive"), valid.alias("_valid"))
    cells = binned.groupBy(*edges).agg(*[
        F.count_if((F.col("_positive") == positive) & (F.col("_valid") == validate)).alias(f"_n{validate:d}{positive:d}")
        for validate in (False, True) for positive in (False, True)]).orderBy(*edges).toPandas()
    return cells[list(edges)].to_numpy(np.int64), cells.iloc[:, len(edges):].to_numpy(np.int64)


def grow_tree(bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, columns: np.ndarray, depth: int, eta: float,
              min_child_weight: float, l2: float) -> Tree:
    """One tree on second-order gradients; a node without a gain sends everything left.

    Cells without a drawn row have no weight and are left out.
    """
    width = int(bins.max(initial=0)) + 1
    drawn = np.flatnonzero(hessian)
    bins, gradient, hessian = bins[drawn], gradient[drawn], hessian[drawn]
    own = [np.ascontiguousarray(bins[:, c]) for c in columns]
    flat, starts = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
    node = np.zeros(len(bins), np.int64)
    features, cuts = [], []

    for level in range(depth):
        g, h = (np.empty((1 << level, len(columns), width)) for _ in range(2))
        for k, values in enumerate(own):
            index = node * width + values
            for sums, weights in ((g, gradient), (h, hessian)):
                sums[:, k] = np.bincount(index, weights, width << level).reshape(-1, width)
        g, h = g.cumsum(axis=2), h.cumsum(axis=2)
        all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
        gain = g ** 2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g ** 2 / (all_h + l2)
        gain[(h < min_child_weight) | (all_h - h < min_child_weight)] = 0
        gain = gain.reshape(1 << level, -1)
        best = gain.argmax(axis=1)
        splits = gain[np.arange(len(best)), best] > 1e-9
        features.append(columns[best // width])
        cuts.append(np.where(splits, best % width, width))
        node = 2 * node + (flat[starts + features[-1][node]] > cuts[-1][node])
    g, h = (np.bincount(node, weights, 1 << depth) for weights in (gradient, hessian))
    return Tree(np.concatenate(features), np.concatenate(cuts), -eta * g / (h + l2))


def boost(bins: np.ndarray, negatives: np.ndarray, positives: np.ndarray, params: dict, seed: int, l2: float = 1.0) -> Iterator[tuple[Tree, np.ndarray]]:
    """Yield one tree after the other, each with the margins of all cells so far (logistic loss).

    ``params`` holds max_depth, eta, subsample, colsample_bytree and
    min_child_weight.  Drawing a share of a cell's rows is a binomial draw of their number.
    """
    draw, margins, features = np.random.default_rng(seed), np.zeros(len(bins)), bins.shape[1]
    while True:
        chance = 1 / (1 + np.exp(-margins))
        no, yes = (draw.binomial(n, params["subsample"]) for n in (negatives, positives))
        columns = np.sort(draw.permutation(features)[:max(1, round(params["colsample_bytree"] * features))])
        tree = grow_tree(bins, (no + yes) * chance - yes, (no + yes) * chance * (1 - chance), columns, int(params["max_depth"]),
                         params["eta"], params["min_child_weight"], l2)
        margins = margins + tree.margins(bins)
        yield tree, margins


def cell_auc(margins: np.ndarray, negatives: np.ndarray, positives: np.ndarray) -> float:
    """Exact area under the ROC curve of counted rows, ties counting half; 0.5 if a class is missing."""
    counted = negatives + positives > 0
    _, rank = np.unique(margins[counted], return_inverse=True)
    no, yes = np.bincount(rank, negatives[counted]), np.bincount(rank, positives[counted])
    pairs = no.sum() * yes.sum()
    return float((yes * (no.cumsum() - no / 2)).sum() / pairs) if pairs else 0.5


def validation_curves(trials: list[dict], cells: tuple[np.ndarray, np.ndarray], rounds: int, seed: int,
                      finished: np.ndarray | None, spark, first_stop: int = 10) -> DataFrame:
    """``trial_id, step, auc``: each trial trained in a task of its own.

    ``finished`` holds the best AUC so far, by round, of the trials that ran to
    their end.  A trial stops at the first round from ``first_stop`` on where
    its own best is below their median.
    """
    shared = spark.sparkContext.broadcast(cells)  # at most MAX_CELLS rows of small integers
    bar = None if finished is None or not len(finished) else np.median(finished, axis=0)

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, counts = shared.value
        for trial in (t for frame in frames for t in frame.to_dict("records")):
            curve, best = [], 0.0
            for step, (_, margins) in zip(range(rounds), boost(bins, counts[:, 0], counts[:, 1], trial, seed + trial["trial_id"])):
                curve.append(cell_auc(margins, counts[:, 2], counts[:, 3]))
                best = max(best, curve[-1])
                if bar is not None and step >= first_stop and best < bar[step]:
                    break
            yield pd.DataFrame({"trial_id": trial["trial_id"], "step": range(len(curve)), "auc": curve})

    table = spark.createDataFrame(pd.DataFrame(trials)).repartition(len(trials))
    return table.mapInPandas(train, "trial_id int, step int, auc double")


def fit_boosted(df: DataFrame, features: Sequence[str], label: str, params: dict, rounds: int, seed: int) -> tuple[dict, list[Tree]]:
    """Bin edges and trees of one model."""
    edges = quantile_edges(df, features)
    bins, counts = count_cells(df, edges, label)
    return edges, [tree for _, (tree, _) in zip(range(rounds), boost(bins, counts[:, 0], counts[:, 1], params, seed))]


def save_boosted(spark, model: tuple[dict, list[Tree]], path: str) -> None:
    edges, trees = model
    spark.createDataFrame([(c, cuts) for c, cuts in edges.items()], "feature string, edges array<double>").coalesce(1).write.parquet(f"{path}/edges")
    rows = [(i, t.features.tolist(), t.cuts.tolist(), t.values.tolist()) for i, t in enumerate(trees)]
    spark.createDataFrame(rows, "step int, features array<int>, cuts array<int>, values array<double>").write.parquet(f"{path}/trees")


def load_boosted(spark, path: str) -> tuple[dict, list[Tree]]:
    edges = {r["feature"]: r["edges"] for r in spark.read.parquet(f"{path}/edges").collect()}
    rows = spark.read.parquet(f"{path}/trees").orderBy("step").collect()
    return edges, [Tree(*(np.array(r[c]) for c in ("features", "cuts", "values"))) for r in rows]


def score_boosted(df: DataFrame, model: tuple[dict, list[Tree]], keep: Sequence[str], out: str = "margin") -> DataFrame:
    """The columns ``keep`` and the model's log odds for every row."""
    edges, trees = model
    names = [f"_bin{i}" for i in range(len(edges))]
    binned = df.select(*keep, *[c.alias(n) for c, n in zip(bin_columns(edges), names)])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bins = frame[names].to_numpy(np.int64)
            yield frame[list(keep)].assign(**{out: sum((t.margins(bins) for t in trees), np.zeros(len(bins)))})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
    return binned.mapInPandas(score, f"{kept}, `{out}` double")
