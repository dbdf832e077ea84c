import math

import pytest

from keelson.operators import drift


def _one_col(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


@pytest.mark.parametrize("ref,cur,expected", [
    (range(0, 100), range(50, 150), 6.652279528),
    ([1] * 100, [2] * 100, 27.630744808),
    ([1] * 100, [0] * 100, 0.0),
])
def test_psi_known_values(spark, ref, cur, expected):
    out = drift.psi_numeric(_one_col(spark, ref), _one_col(spark, cur), ["x"]).collect()[0]
    assert out["psi"] == pytest.approx(expected, abs=1e-8)


def test_psi_needs_fifty_values_per_side(spark):
    out = drift.psi_numeric(_one_col(spark, range(49)), _one_col(spark, range(100)), ["x"]).collect()[0]
    assert out["psi"] is None and out["n_ref"] == 49 and out["n_cur"] == 100


def test_psi_ignores_nulls_and_non_finite(spark):
    rows = [(float(v),) for v in range(60)] + [(None,), (float("nan"),), (float("inf"),)]
    df = spark.createDataFrame(rows, "x double")
    out = drift.psi_numeric(df, df, ["x"]).collect()[0]
    assert out["n_ref"] == 60 and out["psi"] == pytest.approx(0.0, abs=1e-12)


def test_jsd_known_value_and_symmetry(spark):
    a = spark.createDataFrame([("a",)] * 75 + [("b",)] * 25, "c string")
    b = spark.createDataFrame([("a",)] * 25 + [("b",)] * 75, "c string")
    one = drift.js_divergence(a, b, ["c"]).collect()[0]
    two = drift.js_divergence(b, a, ["c"]).collect()[0]
    assert one["jsd"] == pytest.approx(0.130812036, abs=1e-8)
    assert two["jsd"] == pytest.approx(one["jsd"], abs=1e-12)
    assert one["n_categories"] == 2


def test_jsd_all_null_side_is_uniform(spark):
    a = spark.createDataFrame([("a",), ("b",)], "c string")
    b = spark.createDataFrame([(None,), (None,)], "c string")
    out = drift.js_divergence(a, b, ["c"]).collect()[0]
    assert out["jsd"] == pytest.approx(0.0, abs=1e-9)


def test_jsd_numbers_compare_by_value(spark):
    a = spark.createDataFrame([(1.0,), (2.0,)], "c double")
    b = spark.createDataFrame([(1,), (2,)], "c bigint")
    out = drift.js_divergence(a, b, ["c"]).collect()[0]
    assert out["n_categories"] == 2 and out["jsd"] == pytest.approx(0.0, abs=1e-12)


def test_drift_summary_handles_empty_sides(spark):
    report = drift.drift_report(_one_col(spark, range(100)), _one_col(spark, range(100)), ["x"], [])
    s = drift.drift_summary(report).collect()[0]
    assert s["psi_gt_0_25"] == 0 and s["jsd_mean"] is None and math.isclose(s["psi_max"], 0.0, abs_tol=1e-12)
