"""Hard negatives and exact products against plain integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm.hard_negatives import mine_hard_negatives
from keelson.llm.residues import Residues, products

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


@pytest.mark.parametrize("size, width", [(1, 3), (300, 64), (70_000, 64), (1 << 27, 130), (0, 5)])
def test_products_are_exact(size, width):
    draw = np.random.default_rng(size)
    a, b = (draw.integers(-size, size + 1, (n, width)) for n in (20, 30))
    exact = a.astype(object) @ b.T.astype(object)
    assert (products(Residues(a.astype(float)), Residues(b.astype(float))) == exact.astype(np.int64)).all()


def _brute_force(rows, is_anchor):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, vector, label in filter(lambda r: is_anchor(r[0]), usable):
        ranked = sorted(((-score(vector, v), i, other) for i, v, other in usable if i != anchor))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            out += [(anchor, positive, k + 1, r[1], -p, -r[0]) for k, r in enumerate(near)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(0, 0.3, (300, 8)).astype(np.float32).tolist()
    rows = [(i, base[i if i % 3 else 3], int(i % 4), "x") for i in range(300)]  # every third vector is the same
    rows += [(None, base[1], 1, "x"), (400, None, 1, "x"), (401, base[2], None, "x"), (402, [float("nan")] * 8, 1, "x"),
             (500, [None] * 8, 2, "x"), (403, base[5][:3], 1, "x"), (404, [], 1, "x"), (405, [float("inf")] + base[1][1:], 0, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, lambda i: i % 20 == 0)


def test_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 20 == 0).count() == 0
    alone = spark.createDataFrame([(20, [1.0], 1, "x")], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 20 == 0).count() == 0
