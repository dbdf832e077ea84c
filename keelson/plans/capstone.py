"""The monthly batch cycle: gate, warn, measure drift and error, retrain on a window, promote.

Each finished batch is recorded in a state table partitioned by batch; a
restarted cycle skips the batches found there, so a stop between batches
resumes where it left off and a batch that failed half-way is redone whole.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keelson.functions.columns import file_slice
from keelson.operators import drift, experiments, features, models, quality, splits
from keelson.plans.model_jobs import EXPERIMENT, MODEL_NAME, decide_promotion, train_model
from keelson.plans.taxi_checks import PSI_COLUMNS, UNSEEN_COLUMNS, month, trips
from keelson.plans.tracking import RunStore
from keelson.session import path_exists, work_dir
from keelson.sources.tables import read_table

log = logging.getLogger(__name__)

CYCLE_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("gate", T.StringType()),
    T.StructField("gate_reasons", T.ArrayType(T.StringType())), T.StructField("warnings", T.LongType()),
    T.StructField("psi_max", T.DoubleType()), T.StructField("rmse_champion", T.DoubleType()),
    T.StructField("degradation", T.DoubleType()), T.StructField("retrained", T.BooleanType()),
    T.StructField("decision", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("champion_version", T.LongType()),
])

PSI_ALERT = 0.25
DEGRADATION_ALERT = 0.10


def _done(spark: SparkSession, state: str) -> set[str]:
    if not path_exists(spark, state):
        return set()
    return {r["batch"] for r in spark.read.schema(CYCLE_SCHEMA).parquet(state).select("batch").distinct().collect()}


def run_batch(spark: SparkSession, tables_dir: str, store: RunStore, batch: str, reference: str,
              window: int, version: int | None) -> tuple:
    """One batch through every stage; returns its cycle row."""
    cur = month(spark, tables_dir, batch)
    ref = month(spark, tables_dir, reference)
    gate = quality.hard_gate(cur, batch).collect()[0]
    if gate["reject"]:
        store.record_run(EXPERIMENT, "monitor", {"batch": batch}, {}, {"gate": "rejected"})
        return (batch, "rejected", list(gate["reasons"]), 0, None, None, None, False, "stopped", [], version)
    spikes = quality.missingness_spike(ref, cur).where("warn").count()
    unseen = quality.unseen_categories(ref, cur, UNSEEN_COLUMNS).select("column").distinct().count()
    summary = drift.drift_summary(drift.drift_report(ref, cur, PSI_COLUMNS, [])).collect()[0]
    known = store.champion(MODEL_NAME)
    champion = models.load_model(spark, known["model_uri"])
    frame, _ = features.tip_model_frame(cur)
    scored = models.predict(champion, frame)
    rmse = scored.agg(models.rmse_of(scored)).collect()[0][0]
    base_rmse = known["baseline_rmse"]
    degradation = (rmse - base_rmse) / base_rmse if rmse is not None and base_rmse else None
    store.record_run(EXPERIMENT, "monitor", {"batch": batch},
                     {"rmse": rmse, "psi_max": summary["psi_max"], "rmse_increase_pct_vs_baseline": degradation})
    needs = (degradation is not None and degradation > DEGRADATION_ALERT) or (
        summary["psi_max"] is not None and summary["psi_max"] > PSI_ALERT)
    if not needs:
        return (batch, "accepted", [], spikes + unseen, summary["psi_max"], rmse, degradation, False, "keep", [], version)
    rows = splits.training_window(trips(spark, tables_dir), batch, window).drop("slice")
    cand_uri, _ = train_model(spark, rows, store, step="retrain", holdout=False)
    decision = decide_promotion(spark, tables_dir, store, cand_uri, champion, version, batch, reference)
    new_version = store.champion(MODEL_NAME)["version"]
    return (batch, "accepted", [], spikes + unseen, summary["psi_max"], rmse, degradation, True,
            decision["decision"], list(decision["reasons"]), new_version)


def first_champion(spark: SparkSession, tables_dir: str, store: RunStore, reference: str) -> int:
    """Train the first champion on the reference month; its version follows those of the alias log."""
    uri, errors = train_model(spark, month(spark, tables_dir, reference), store)
    log_df = read_table(spark, tables_dir, "alias_log")
    replaced = experiments.current_version(log_df, MODEL_NAME, "champion").first()["version"]
    version = store.register_version(MODEL_NAME, uri, errors.first()["rmse"], replaced or 0)
    store.make_champion(MODEL_NAME, version, replaced, "bootstrap")
    return version


def capstone_batch_cycle(spark: SparkSession, tables_dir: str, reference: str = "01", batches: tuple[str, ...] | None = None,
                         window: int = 2, state_dir: str | None = None) -> DataFrame:
    """Run every new monthly batch through the cycle in order; resume from the state table."""
    root = state_dir or work_dir(spark, "cycle")
    state = os.path.join(root, "cycle")
    store = RunStore(spark, os.path.join(root, "tracking"))
    if batches is None:
        labels = sorted(r["s"] for r in trips(spark, tables_dir).select(file_slice("source_file").alias("s")).distinct().collect())
        batches = tuple(s for s in labels if s > reference)
    champion = store.champion(MODEL_NAME)
    version = first_champion(spark, tables_dir, store, reference) if champion is None else champion["version"]
    done = _done(spark, state)
    for batch in batches:
        if batch in done:
            continue
        row = run_batch(spark, tables_dir, store, batch, reference, window, version)
        version = row[-1]
        (spark.createDataFrame([row], CYCLE_SCHEMA).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(state))
        log.info("batch %s: %s", batch, row[8])
    return spark.read.schema(CYCLE_SCHEMA).parquet(state).select(*CYCLE_SCHEMA.names).orderBy("batch")
