import os
import tempfile

from pyspark.sql import functions as F

from keelson.plans import capstone, model_jobs
from keelson.plans.tracking import RunStore

COLS = ["batch", "gate", "gate_reasons", "retrained", "decision", "reasons", "champion_version"]


def test_resumed_cycle_equals_a_straight_run(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    straight = tempfile.mkdtemp(prefix="cycle-straight-")
    resumed = tempfile.mkdtemp(prefix="cycle-resumed-")
    whole = capstone.capstone_batch_cycle(spark, tables, state_dir=straight).select(*COLS).collect()
    # Stop after two batches, then start again over all batches.
    capstone.capstone_batch_cycle(spark, tables, batches=("02", "03"), state_dir=resumed)
    again = capstone.capstone_batch_cycle(spark, tables, state_dir=resumed).select(*COLS).collect()
    assert again == whole
    assert [r["batch"] for r in whole] == sorted(r["batch"] for r in whole) and whole[0]["batch"] == "02"
    # The restart skipped finished batches: every batch was checked exactly once.
    runs = RunStore(spark, os.path.join(resumed, "tracking")).runs()
    checked = runs.where(F.col("tags")["pipeline_step"] == "monitor").groupBy(F.col("params")["batch"]).count()
    assert sorted(r[1] for r in checked.collect()) == [1] * len(whole)
    # A batch is only promoted after a retrain, and the champion version never decreases.
    versions = [r["champion_version"] or 0 for r in whole]
    assert versions == sorted(versions)
    assert all(r["degradation"] is not None for r in capstone.capstone_batch_cycle(spark, tables, state_dir=straight).where("gate = 'accepted'").collect())
    assert all(r["retrained"] for r in whole if r["decision"] == "promote")


def test_rejected_candidate_does_not_become_champion(spark, tmp_path):
    store = RunStore(spark, f"file://{tmp_path}/store")
    assert store.champion("m") is None
    first = store.register_version("m", "a", 2.0, above=6)
    store.make_champion("m", first, None, "test")
    rejected = store.register_version("m", "b", 3.0)
    assert (first, rejected) == (7, 8)
    assert (store.champion("m")["model_uri"], store.champion("m")["baseline_rmse"]) == ("a", 2.0)
    store.make_champion("m", rejected, first, "test")
    assert store.champion("m")["model_uri"] == "b"


def test_first_promotion_without_a_champion(spark, data_root, tmp_path, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    read = model_jobs.read_table
    monkeypatch.setattr(model_jobs, "read_table", lambda s, d, name: read(s, d, name).limit(0) if name == "alias_log" else read(s, d, name))
    first = model_jobs.promote_tip_model(spark, tables, tracking_dir=f"file://{tmp_path}/store").first()
    assert (first["decision"], first["champion_version"], first["rmse_champion"], first["reasons"]) == ("bootstrap", None, None, [])
    second = model_jobs.promote_tip_model(spark, tables, tracking_dir=f"file://{tmp_path}/store").first()
    # The same candidate again brings no improvement.
    assert (second["decision"], second["champion_version"]) == ("reject", 1) and "no_improvement" in second["reasons"]
