"""Searches for classifier settings, against results worked out with plain loops."""

import itertools
import os

import numpy as np
import pytest

from keelson.operators import boosting
from keelson.operators.support_vectors import Model, fit_models, row_blocks, scalings


def _auc(pairs):
    """Share of (positive, negative) pairs in the right order, ties counting half."""
    yes, no = ([s for s, y in pairs if y == want] for want in (1, 0))
    return sum((a > b) + (a == b) / 2 for a, b in itertools.product(yes, no)) / (len(yes) * len(no))


def test_cell_auc_counts_pairs():
    draw = np.random.default_rng(2)
    margins, no, yes = draw.integers(0, 5, 12) / 2, draw.integers(0, 4, 12), draw.integers(0, 4, 12)
    rows = [(m, y) for m, a, b in zip(margins, no, yes) for y in [0] * a + [1] * b]
    assert boosting.cell_auc(margins, no, yes) == pytest.approx(_auc(rows))


def test_one_tree_finds_the_best_split():
    bins = np.array([[0, 1], [1, 2], [2, 1], [3, 2]])
    negatives, positives = np.array([9, 8, 1, 0]), np.array([0, 1, 9, 9])
    params = {"subsample": 1.0, "colsample_bytree": 1.0, "max_depth": 1, "eta": 1.0, "min_child_weight": 0.01}
    tree, margins = next(boosting.boost(bins, negatives, positives, params, seed=0))
    assert (tree.features[0], tree.cuts[0]) == (0, 1)
    # At the start every row has chance 1/2: gradients sum to (17 - 1) / 2 left, hessians to 18 / 4.
    assert margins[:2] == pytest.approx(-8 / (18 / 4 + 1)) and margins[2:] == pytest.approx((18 - 1) / 2 / (19 / 4 + 1))


@pytest.mark.parametrize("gamma", [None, 0.1])
def test_support_vectors_reach_the_minimum(spark, gamma):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(200, 2))
    y = (x[:, 0] + draw.normal(0, 0.5, 200) > 0.2).astype(int)
    df = spark.createDataFrame([(*map(float, a), int(b), i % 3) for i, (a, b) in enumerate(zip(x, y))], "a double, b double, y int, fold int")
    scaling = scalings(df, ["a", "b"], 3)
    outside = np.arange(200) % 3 != 1
    assert scaling[1][0] == pytest.approx(x[outside].mean(axis=0)) and scaling[1][1] == pytest.approx(x[outside].std(axis=0))
    model = Model(10.0, gamma, 1, *scaling[1])
    weights = fit_models(row_blocks(df.repartition(3), ["a", "b"], "y"), [model])[0]
    z, sign = model.inputs(x[outside]), 2 * y[outside] - 1
    slack = np.maximum(0, 1 - sign * (z @ weights))
    gradient = np.append(weights[:-1], 0) - 2 * 10.0 * (sign * slack) @ z
    assert np.abs(gradient).max() < 1e-3
