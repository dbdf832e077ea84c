import numpy as np
import pytest
from keelson.plans import model_jobs
from keelson.sources.tables import read_table

FEATS = ["x0", "x1", "x2", "x3", "x4", "x5"]


def _points(spark, sf):
    return read_table(spark, sf, "points").where(" AND ".join(f"{c} IS NOT NULL" for c in FEATS))


def test_pca_matches_numpy(spark, sf):
    pts = _points(spark, sf)
    arr = np.array([[r[c] for c in FEATS] for r in pts.collect()])
    z = (arr - arr.mean(axis=0)) / arr.std(axis=0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    got = model_jobs.pca_points(spark, sf).where("feature = 'x0'").orderBy("component").collect()
    assert np.allclose([r["explained_ratio"] for r in got], vals / vals.sum())
    assert got[-1]["cumulative_ratio"] == pytest.approx(1.0)


def test_sgd_matches_full_batch_gradient(spark, sf):
    pts = _points(spark, sf)
    arr = np.array([[r[c] for c in FEATS] + [r["target"]] for r in pts.collect()])
    x = (arr[:, :6] - arr[:, :6].mean(axis=0)) / arr[:, :6].std(axis=0)
    y = arr[:, 6]
    w, b, v = np.zeros(6), 0.0, np.zeros(7)
    losses = []
    for _ in range(20):
        r = y - (x @ w + b)
        losses.append(0.5 * np.mean(r * r))
        g = np.concatenate([-(x * r[:, None]).mean(axis=0), [-r.mean()]])
        v = 0.9 * v + g
        w, b = w - 0.05 * v[:6], b - 0.05 * v[6]
    got = model_jobs.data_parallel_sgd(spark, sf).orderBy("step").collect()
    assert np.allclose([r["loss"] for r in got], losses)
