"""Train, score, monitor, retrain and promote the tip model; fit the linear and
component models of the labelled points."""

from __future__ import annotations

import logging
import os

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import file_slice, hash_draw, numeric_columns
from keelson.operators import drift, evaluation, experiments, features, models, profile, quality, splits
from keelson.plans.taxi_checks import CURRENT_MONTH, PSI_COLUMNS, REFERENCE_MONTH, month, write_checks
from keelson.plans.tracking import RunStore
from keelson.session import work_dir
from keelson.sources.sinks import write_table
from keelson.sources.tables import read_table

log = logging.getLogger(__name__)

EXPERIMENT = "taxi_tip"
MODEL_NAME = "taxi_tip_000_0"
POINT_FEATURES = ["x0", "x1", "x2", "x3", "x4", "x5"]


def _lineage(store: RunStore, run_id: str, slices: DataFrame) -> None:
    store.record_lineage(run_id, profile.dataset_fingerprint(slices.withColumn("slice", file_slice("source_file")),
                                                             "slice", "trips_2020-"))


def train_model(spark: SparkSession, rows: DataFrame, store: RunStore, step: str = "train", seed: int = 0,
                holdout: bool = True, max_depth: int = 8, min_leaf: int = 200) -> tuple[str, DataFrame]:
    """Fit the tip tree on card rows (seeded 80/20 holdout when asked); save it and record a run."""
    frame, feats = features.tip_model_frame(rows)
    if holdout:
        split = splits.random_split(frame, "trip_id", seed, 0.2)
        train, valid = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    else:
        train, valid = frame, None
    pipeline, medians = models.fit_tip_tree(train, feats, max_depth, min_leaf, seed)
    uri = models.save_model(spark, pipeline, feats, medians, work_dir(spark, "model"))
    saved = models.SavedModel(pipeline, feats, medians, uri)
    if valid is not None:
        scored = models.predict(saved, valid)
        metrics = evaluation.regression_metrics(scored)
        m = metrics.first()
        result = spark.createDataFrame([(train.count(), m["n"], m["rmse"], m["mae"], m["r2"])],
                                       "n_train bigint, n_valid bigint, rmse double, mae double, r2 double")
        run_metrics = {"root_mean_squared_error": m["rmse"], "r2_score": m["r2"], "mean_absolute_error": m["mae"]}
    else:
        result, run_metrics = None, {}
    run_id = store.record_run(EXPERIMENT, step, {"max_depth": max_depth, "min_samples_leaf": min_leaf, "seed": seed,
                                                 "features": ",".join(feats)}, run_metrics, {"model_uri": uri},
                              has_model=True)
    _lineage(store, run_id, rows)
    return uri, result


def train_tip_model(spark: SparkSession, tables_dir: str, slice_label: str = REFERENCE_MONTH, seed: int = 0,
                    tracking_dir: str | None = None) -> DataFrame:
    """Holdout error of the tip tree trained on one month of card trips."""
    store = RunStore(spark, tracking_dir)
    _, result = train_model(spark, month(spark, tables_dir, slice_label), store, seed=seed)
    return result


def current_model(spark: SparkSession, tables_dir: str, store: RunStore, reference: str = REFERENCE_MONTH) -> models.SavedModel:
    """The latest recorded train or retrain model; trains one on the reference month if there is none."""
    latest = experiments.latest_model(store.runs()).where(F.col("experiment_id") == EXPERIMENT).collect()
    if not latest:
        train_model(spark, month(spark, tables_dir, reference), store)
        latest = experiments.latest_model(store.runs()).where(F.col("experiment_id") == EXPERIMENT).collect()
    return models.load_model(spark, latest[0]["model_uri"])


def score_trips(spark: SparkSession, tables_dir: str, current: str = CURRENT_MONTH, tracking_dir: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Score every card trip of a slice with the saved model; predictions are written as Parquet."""
    store = RunStore(spark, tracking_dir)
    saved = current_model(spark, tables_dir, store)
    frame, _ = features.tip_model_frame(month(spark, tables_dir, current))
    target = out_dir or work_dir(spark, "predictions")
    models.predict(saved, frame).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def retrain_tip_model(spark: SparkSession, tables_dir: str, train_slices: tuple[str, ...] = ("01", "04"),
                      eval_slice: str = "08", tracking_dir: str | None = None) -> DataFrame:
    """Refit on several months and compare with the current model on an evaluation month."""
    store = RunStore(spark, tracking_dir)
    base = current_model(spark, tables_dir, store)
    parts = [month(spark, tables_dir, s) for s in train_slices]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    new_uri, _ = train_model(spark, rows, store, step="retrain", holdout=False)
    new = models.load_model(spark, new_uri)
    frame, _ = features.tip_model_frame(month(spark, tables_dir, eval_slice))
    both = models.predict_both(base, new, frame, ("base", "new"))
    out = evaluation.compare_models(both, "label", "base", "new")
    m = out.collect()[0]
    run_id = store.record_run(EXPERIMENT, "retrain", {}, {"rmse_new": m["rmse_new"], "rmse_base": m["rmse_base"]},
                              {"model_uri": new_uri}, has_model=True)
    _lineage(store, run_id, month(spark, tables_dir, eval_slice))
    return spark.createDataFrame([m], out.schema)


def decide_promotion(spark: SparkSession, tables_dir: str, store: RunStore, candidate_uri: str,
                     champion: models.SavedModel | None, champion_version: int | None, batch: str, reference: str) -> Row:
    """Register a candidate as the next version, compare it with the champion, record the decision and move the alias.

    The candidate's error on the batch is its baseline.  Without a champion the candidate takes its place.
    """
    candidate = models.load_model(spark, candidate_uri)

    def predictions(label: str) -> DataFrame:
        frame, _ = features.tip_model_frame(month(spark, tables_dir, label))
        if champion is None:
            return models.predict(candidate, frame).select(
                "label", F.lit(None).cast("double").alias("champion"), F.col("prediction").alias("candidate"))
        return models.predict_both(champion, candidate, frame, ("champion", "candidate"))

    rows = month(spark, tables_dir, batch)
    null_labels = rows.where(F.col("payment_type") == 1).agg(F.count_if(F.col("tip_amount").isNull()).alias("_null_labels"))
    decision = evaluation.promotion_decision(predictions(batch), predictions(reference), quality.hard_gate(rows, batch),
                                             null_labels, batch, champion_version, champion is not None).first()
    version = store.register_version(MODEL_NAME, candidate_uri, decision["rmse_candidate"], champion_version or 0)
    run_id = store.record_run(EXPERIMENT, "promote", {"batch": batch, "version": version}, {},
                              {"decision": decision["decision"], "reasons": ",".join(decision["reasons"])})
    if decision["decision"] != "reject":
        store.make_champion(MODEL_NAME, version, champion_version, run_id)
    return decision


def promote_tip_model(spark: SparkSession, tables_dir: str, batch: str = CURRENT_MONTH,
                      reference: str = REFERENCE_MONTH, tracking_dir: str | None = None) -> DataFrame:
    """Decide whether a retrained candidate replaces the champion; record the decision and alias moves.

    The champion is the one of the tracking folder.  Where that has none but the alias log
    names a version, the latest trained model stands for it; without either there is no champion.
    """
    store = RunStore(spark, tracking_dir)
    known = store.champion(MODEL_NAME)
    if known is not None:
        version, champion = known["version"], models.load_model(spark, known["model_uri"])
    else:
        version = experiments.current_version(read_table(spark, tables_dir, "alias_log"), MODEL_NAME, "champion").first()["version"]
        champion = None if version is None else current_model(spark, tables_dir, store, reference)
    rows = month(spark, tables_dir, reference).unionByName(month(spark, tables_dir, batch), allowMissingColumns=True)
    candidate_uri, _ = train_model(spark, rows, store, step="retrain", holdout=False)
    decision = decide_promotion(spark, tables_dir, store, candidate_uri, champion, version, batch, reference)
    return spark.createDataFrame([decision], evaluation.PROMOTION_SCHEMA)


def monitor_metrics(spark: SparkSession, ref: DataFrame, cur: DataFrame, zones: DataFrame) -> DataFrame:
    """Integrity metrics of the current slice and raw-space drift metrics against the reference."""
    return batch_metrics(quality.integrity_metrics(cur, zones), drift.drift_report(ref, cur, PSI_COLUMNS, []))


def batch_metrics(integrity: DataFrame, report: DataFrame) -> DataFrame:
    """Integrity metrics and the summary of a drift report as one metric table."""
    summary = drift.drift_summary(report).select(
        F.col("psi_mean").alias("drift_raw_psi_mean"), F.col("psi_max").alias("drift_raw_psi_max"),
        F.col("psi_gt_0_25").cast("double").alias("drift_raw_psi_gt_0_25"))
    drift_long = summary.unpivot([], summary.columns, "metric", "value")
    return integrity.select("metric", "value").unionByName(drift_long)


def monitor_taxi_batch(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH,
                       current: str = CURRENT_MONTH, inject: str | None = None, tracking_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """One metric table for a batch: integrity, drift, and (recorded in the run) model error.

    The metrics are summarised from the check tables and the drift table, which are written as JSON.
    """
    store = RunStore(spark, tracking_dir)
    ref = month(spark, tables_dir, reference)
    cur = month(spark, tables_dir, current)
    if inject:
        cur = features.inject_faults(cur, 0, inject)
    zones = read_table(spark, tables_dir, "zones")
    target = out_dir or work_dir(spark, "monitor")
    report = drift.drift_report(ref, cur, PSI_COLUMNS, [])
    write_table(report.coalesce(1), os.path.join(target, "drift"), "json")
    metrics = batch_metrics(quality.summarize_integrity(write_checks(cur, zones, os.path.join(target, "checks"))),
                            spark.read.schema(report.schema).json(os.path.join(target, "drift")))
    values = {r["metric"]: r["value"] for r in metrics.collect()}
    model_metrics = {}
    if "tip_amount" in cur.columns:
        saved = current_model(spark, tables_dir, store, reference)
        frame, _ = features.tip_model_frame(cur)
        try:
            scored = models.predict(saved, frame)
            cur_rmse = scored.agg(models.rmse_of(scored)).collect()[0][0]
            base = experiments.latest_model(store.runs()).join(store.runs().select(
                "run_id", F.col("metrics").getItem("root_mean_squared_error").alias("b")), "run_id").collect()
            base_rmse = base[0]["b"] if base else None
            model_metrics = {"cur_rmse": cur_rmse,
                             "rmse_increase_pct_vs_baseline": (cur_rmse - base_rmse) / base_rmse
                             if cur_rmse is not None and base_rmse else None}
        except KeyError as exc:
            log.warning("model not scored: %s", exc)
    store.record_run(EXPERIMENT, "monitor", {"reference": reference, "current": current},
                     {**{k: v for k, v in values.items()}, **model_metrics})
    return spark.createDataFrame(list(values.items()), "metric string, value double")


# ---- labelled points --------------------------------------------------------------------------------------

def fit_ridge(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH, alpha: float = 1.0,
              seed: int = 0) -> DataFrame:
    """Ridge regression of the tip on the numeric card-trip columns, coefficients by size."""
    rows = month(spark, tables_dir, reference).where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    feats = numeric_columns(rows, exclude=("tip_amount", "trip_id"))
    split = splits.random_split(rows, "trip_id", seed, 0.2)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    medians = features.fit_medians(train, feats).collect()[0].asDict()
    kept = [c for c in feats if medians[c] is not None]
    fills = {c: medians[c] for c in kept}
    tr = train.select("tip_amount", *[F.col(c).cast("double") for c in kept]).fillna(fills)
    xx, xy, sx, sy, n = models.gram(tr, kept, "tip_amount")
    b0, w = models.ridge_from_gram(xx, xy, sx, sy, n, alpha)
    te = test.select(F.col("tip_amount").alias("label"), *[F.col(c).cast("double") for c in kept]).fillna(fills)
    scored = te.withColumn("prediction", models.linear_prediction(b0, kept, w))
    m = evaluation.regression_metrics(scored).collect()[0]
    log.info("ridge test rmse %.4f r2 %s", m["rmse"], m["r2"])
    return models.coefficient_table(spark, b0, kept, w)


def _complete_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = read_table(spark, tables_dir, "points")
    return pts.where(" AND ".join(f"{c} IS NOT NULL" for c in POINT_FEATURES))


def fit_linear_svr(spark: SparkSession, tables_dir: str, c: float = 1.0, epsilon: float = 0.2, seed: int = 0) -> DataFrame:
    """Linear support-vector regression of ``target`` on the complete labelled points."""
    pts = splits.random_split(_complete_points(spark, tables_dir), "point_id", seed, 0.2)
    train = pts.where(F.col("split") == "train").select(*POINT_FEATURES, "target").cache()
    b0, w, obj = models.fit_linear_svr(train, POINT_FEATURES, "target", c, epsilon)
    train.unpersist()
    test = pts.where(F.col("split") == "test").withColumn("prediction", models.linear_prediction(b0, POINT_FEATURES, w))
    m = evaluation.regression_metrics(test.withColumnRenamed("target", "label")).collect()[0]
    log.info("linear SVR objective %.4f, test rmse %.4f r2 %s", obj, m["rmse"], m["r2"])
    return models.coefficient_table(spark, b0, POINT_FEATURES, w)


def _standardised_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _complete_points(spark, tables_dir)
    return features.standardize(pts, features.fit_scaler(pts, POINT_FEATURES), POINT_FEATURES)


def pca_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loadings, explained variance and cumulative share of the standardised points' components.

    The component scores of every complete point are written to ``scores``.
    """
    points = _standardised_points(spark, tables_dir)
    vals, vecs = models.principal_components(points, POINT_FEATURES)
    cols = [models.linear_prediction(0.0, POINT_FEATURES, vecs[:, k]).alias(f"pc{k + 1}") for k in range(vecs.shape[1])]
    points.select("point_id", *cols).write.parquet(os.path.join(out_dir or work_dir(spark, "components"), "scores"))
    total = float(np.sum(vals))
    rows = []
    cum = 0.0
    for k in range(len(vals)):
        ratio = float(vals[k]) / total
        cum += ratio
        for i, f in enumerate(POINT_FEATURES):
            rows.append((k + 1, f, float(vecs[i, k]), ratio, cum))
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_ratio double, "
                                       "cumulative_ratio double").orderBy("component", "feature")


def data_parallel_sgd(spark: SparkSession, tables_dir: str, shards: int = 4, steps: int = 20, lr: float = 0.05,
                      momentum: float = 0.9) -> DataFrame:
    """Momentum gradient descent for linear regression, one shared update per step from
    row-weighted shard gradients (each shard's sums come from one grouped aggregate)."""
    z = _standardised_points(spark, tables_dir).withColumn(
        "shard", (hash_draw(0, "shard", "point_id") % shards).cast("int")).select("shard", *POINT_FEATURES, "target").cache()
    d = len(POINT_FEATURES)
    w = np.zeros(d)
    b = 0.0
    v = np.zeros(d + 1)
    rows = []
    for step in range(1, steps + 1):
        r = F.col("target") - models.linear_prediction(b, POINT_FEATURES, w)
        per = z.groupBy("shard").agg(
            F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("sse"), F.sum(-r).alias("gb"),
            *[F.sum(-r * F.col(c)).alias(f"g{i}") for i, c in enumerate(POINT_FEATURES)]).collect()
        n = sum(p["n"] for p in per)
        shard_grads = [(p["n"], np.array([p[f"g{i}"] for i in range(d)] + [p["gb"]]) / p["n"]) for p in per]
        grad = sum(cnt * g for cnt, g in shard_grads) / n
        loss = 0.5 * sum(p["sse"] for p in per) / n
        rows.append((step, float(loss), [float(x) for x in list(w) + [b]]))
        v = momentum * v + grad
        w = w - lr * v[:d]
        b = b - lr * v[d]
    z.unpersist()
    return spark.createDataFrame(rows, "step int, loss double, weights array<double>")


SLICE_FEATURES = ("DOLocationID", "PULocationID", "RatecodeID", "VendorID", "passenger_count", "pickup_hour", "pickup_weekday")


def scan_evaluated_model(evaluated: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Trip segments in which a model errs more than overall, from rows with ``label`` and ``prediction``.

    The scan is written, and a run records whether it blocks the model's promotion.
    """
    spark = evaluated.sparkSession
    target = out_dir or work_dir(spark, "slice-scan")
    hours = evaluated.withColumn("pickup_hour", F.hour("lpep_pickup_datetime")).withColumn("pickup_weekday", F.weekday("lpep_pickup_datetime"))
    evaluation.slice_errors(hours, SLICE_FEATURES).write.parquet(os.path.join(target, "errors"))
    evaluation.weak_slices(spark.read.parquet(os.path.join(target, "errors"))).write.parquet(os.path.join(target, "scan"))
    scan = spark.read.parquet(os.path.join(target, "scan"))
    failing = scan.where("failing").count()
    RunStore(spark, os.path.join(target, "tracking")).record_run(
        "tip_model", "promotion_scan", metrics={"failing_slices": failing}, tags={"promotion": "blocked" if failing else "allowed"})
    return scan
