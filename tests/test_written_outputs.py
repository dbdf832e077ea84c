"""What jobs write beside their result, read back; and files read in mixed formats."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.plans import analytics, archive_jobs, demand_jobs, feature_jobs, model_jobs, taxi_checks, trace_jobs
from keelson.sources.tables import load_files


def test_later_batches_use_the_saved_features(spark, sf, tmp_path):
    target = str(tmp_path / "features")
    table = feature_jobs.build_trip_features(spark, sf, out_dir=target)
    columns = json.loads(spark.read.text(os.path.join(target, "columns")).first()[0])
    assert [(c["name"], c["type"]) for c in columns] == table.dtypes
    batch = feature_jobs.card_trips(feature_jobs.month(spark, sf, "04"))
    again = feature_jobs.apply_trip_features(batch, os.path.join(target, "fitted"))
    own = table.where("side = 'batch'").drop("side")
    assert again.count() == own.count() and again.exceptAll(own).count() == 0


def test_event_log_reports_every_shard(spark, sf, tmp_path):
    target = str(tmp_path / "log")
    rows = analytics.ordered_event_log(spark, sf, out_dir=target).count()
    report = spark.read.parquet(os.path.join(target, "shard_report")).collect()
    assert len(report) == 8 and sum(r["rows"] for r in report) == rows and all(r["rows"] and r["bytes"] for r in report)


def test_every_run_has_a_summary(spark, sf, tmp_path):
    target = str(tmp_path / "diagnosis")
    ranks = trace_jobs.diagnose_training_runs(spark, sf, out_dir=target).collect()
    summaries = {r.run_id: r.summary for r in spark.read.parquet(os.path.join(target, "summaries")).collect()}
    assert set(summaries) == {r.run_id for r in ranks}
    assert all(f"rank {r.rank}: {r.bottleneck}" in summaries[r.run_id] for r in ranks)


# Invented deliveries: quoted commas, quotes and line breaks, numbers with many digits, an unreadable time.
CSV = '''id,note,at,amount,extra
9007199254740993,"a, ""b""
c",2020-01-02 03:04:05.25,0.1,x
2.0, é ,not recorded,1e-300,x
2.5,"",2020-01-02 03:04:05,,x
'''


def test_mixed_files_keep_digits_and_texts(spark, tmp_path):
    (tmp_path / "a.CSV").write_text(CSV, encoding="utf-8")
    schema = spark.createDataFrame([], "id bigint, note string, at timestamp_ntz, amount double, absent int").schema
    spark.createDataFrame([(7, " ")], "id int, note string").write.parquet(str(tmp_path / "b.parquet"))
    rows = load_files(spark, [str(tmp_path / "a.CSV"), str(tmp_path / "b.parquet")], schema)
    assert rows.columns == ["format", "id", "note", "at", "amount", "absent"]
    found = {tuple(r) for r in rows.withColumn("at", F.col("at").cast("string")).collect()}
    assert found == {("csv", 9007199254740993, 'a, "b"\nc', "2020-01-02 03:04:05.25", 0.1, None), ("csv", 2, " é ", None, 1e-300, None),
                     ("csv", None, None, "2020-01-02 03:04:05", None, None), ("parquet", 7, " ", None, None, None)}


def test_bad_paths_are_named(spark, tmp_path):
    schema = spark.createDataFrame([], "id bigint").schema
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        load_files(spark, [str(tmp_path / "missing.csv")], schema)
    with pytest.raises(ValueError, match="table.json"):
        load_files(spark, [str(tmp_path / "table.json")], schema)


def test_gate_decision_is_recorded(spark, sf, tmp_path):
    decision = taxi_checks.hard_gate(spark, sf, out_dir=str(tmp_path / "gate")).first()
    recorded = json.loads(next((tmp_path / "gate" / "decision").glob("*.json")).read_text())
    assert recorded == {"batch": "04", "reject": decision.reject, "reasons": decision.reasons}


def test_monitoring_writes_every_check_table(spark, sf, tmp_path):
    metrics = {r.metric: r.value for r in model_jobs.monitor_taxi_batch(spark, sf, out_dir=str(tmp_path / "m")).collect()}
    checks = {p.name for p in (tmp_path / "m" / "checks").iterdir()}
    assert {"ranges", "domains", "missingness"} & checks and len(checks) >= 5
    assert metrics == {r.metric: r.value for r in model_jobs.monitor_metrics(
        spark, taxi_checks.month(spark, sf, "01"), taxi_checks.month(spark, sf, "04"), taxi_checks.read_table(spark, sf, "zones")).collect()}


def test_replay_totals_add_up(spark, sf, tmp_path):
    ticks = demand_jobs.zone_replay_metrics(spark, sf, out_dir=str(tmp_path / "r")).collect()
    for total in spark.read.parquet(str(tmp_path / "r" / "totals")).collect():
        own = [t for t in ticks if t.run_id == total.run_id]
        assert (total.ticks, total.completed_ticks, total.late) == (len(own), sum(t.completed for t in own), sum(t.late for t in own))


def test_components_scores_and_kept_months_are_written(spark, sf, tmp_path):
    loadings = model_jobs.pca_points(spark, sf, out_dir=str(tmp_path / "p")).where("component = 1").collect()
    scores = spark.read.parquet(str(tmp_path / "p" / "scores"))
    variances = scores.select([F.var_pop(f"pc{k}") for k in range(1, 7)]).first()
    assert variances[0] / sum(variances) == pytest.approx(loadings[0].explained_ratio)
    months = analytics.dominant_period(spark, sf, out_dir=str(tmp_path / "d")).collect()
    assert spark.read.parquet(str(tmp_path / "d" / "trips")).count() == sum(m.rides for m in months)


def test_text_table_is_written_converted(spark, tmp_path):
    # Invented rows: mostly timestamps in one column, plain words in the other.
    table = spark.createDataFrame([("2020-01-01 00:00:00", "a")] * 9 + [("soon", "2020-01-01 00:00:00")], "at string, word string")
    found = {r["column"]: r["converted"] for r in feature_jobs.convert_text_table(table, str(tmp_path / "t")).collect()}
    converted = spark.read.parquet(str(tmp_path / "t" / "converted"))
    assert found == {"at": True, "word": False} and dict(converted.dtypes) == {"at": "timestamp_ntz", "word": "string"}
    assert converted.where("at is null").count() == 1


def test_archive_holds_every_trip_once(spark, sf, tmp_path):
    target = str(tmp_path / "archive")
    fates = archive_jobs.build_trip_archive(spark, sf, out_dir=target)
    kept, aside = (spark.read.parquet(os.path.join(target, x)) for x in ("archive", "quarantine"))
    assert kept.count() == fates.where("size(reasons) = 0").count() and kept.count() + aside.count() == fates.count()
    rows = taxi_checks.trips(spark, sf)
    assert set(rows.columns) < set(kept.columns) and set(rows.columns) < set(aside.columns)
    report = spark.read.parquet(os.path.join(target, "report")).collect()
    assert sum(r.delivered for r in report) == rows.count()
    assert all(r.delivered == r.repeated + r.kept + r.quarantined for r in report)


def test_decisions_are_judged_by_the_next_tick(spark, sf):
    quarter = dt.timedelta(minutes=15)
    pickups = {m: Counter() for m in (4, 5)}
    for r in taxi_checks.trips(spark, sf).where("source_file like '%-04.parquet' or source_file like '%-05.parquet'").collect():
        at, file_month = r.lpep_pickup_datetime, int(r.source_file[-10:-8])
        if (at.year, at.month) == (2020, file_month):
            pickups[file_month][r.PULocationID, at.replace(minute=at.minute // 15 * 15, second=0, microsecond=0)] += 1
    start = dt.datetime(2020, 4, 1)
    april = [start + k * quarter for k in range(30 * 96)]
    slots = Counter((t.hour, t.weekday()) for t in april)
    usual = Counter()
    for (zone, t), n in pickups[4].items():
        usual[zone, t.hour, t.weekday()] += n
    expected = {}
    for d in demand_jobs.zone_replay_finalize(spark, sf).collect():
        t = start + (d.tick_id + 1) * quarter
        if (t.year, t.month) == (2020, 5):
            busy = pickups[5][d.zone_id, t] > 1.5 * usual[d.zone_id, t.hour, t.weekday()] / slots[t.hour, t.weekday()]
            own = expected.setdefault((d.run_id, d.used_fallback), [0, 0, 0, 0])
            for k, hit in enumerate((True, d.decision == "NEED", busy, d.decision == "NEED" and busy)):
                own[k] += hit
    found = {(r.run_id, r.used_fallback): [r.decisions, r.needs, r.busy, r.hits] for r in demand_jobs.audit_replay_decisions(spark, sf).collect()}
    assert found == expected and found
