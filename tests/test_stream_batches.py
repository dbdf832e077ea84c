"""Streams over many small files: few micro-batches, and the same result as with one for every file."""

import datetime as dt
import os

from keelson.streaming import trips

AT = dt.datetime(2020, 5, 1)
REPORTS = "report_id bigint, run_id string, policy string, zone_id bigint, tick_id bigint, tick_opened_at timestamp_ntz, arrived_at timestamp_ntz, decision string, task_latency_s double, attempt int"


def made_up_reports(spark, path, files=6):
    """Invented reports of three runs, dealt over the files; every third is repeated later with another decision."""
    rows = [(100 * again + 10 * run + zone, f"run{run}", "async", zone, tick, AT, AT + dt.timedelta(seconds=zone + 5 * again), "OK" if again else "NEED", 0.5, again + 1)
            for run in range(3) for zone in range(4) for tick in range(1) for again in range(2) if not again or zone % 3 == 0]
    for k in range(files):
        spark.createDataFrame(rows[k::files], REPORTS).coalesce(1).write.mode("append").parquet(path)
    return spark.createDataFrame([], REPORTS).schema


def batches(path):
    return sum(name.isdigit() for name in os.listdir(os.path.join(path, "commits")))


def test_first_reports_take_waiting_files_together(spark, tmp_path):
    source = str(tmp_path / "in")
    schema = made_up_reports(spark, source)
    run = lambda name, *limit: trips.first_reports_stream(spark, source, schema, str(tmp_path / name), str(tmp_path / f"{name}-sink"), *limit).collect()
    together, single = run("together"), run("single", 1)
    assert together == single and len(together) == 12 and {r.decision for r in together} == {"NEED"}
    assert batches(tmp_path / "together") < 3 < batches(tmp_path / "single")


def test_zone_state_takes_waiting_files_together(spark, tmp_path):
    source = str(tmp_path / "in")
    schema = made_up_reports(spark, source)
    run = lambda name, *limit: trips.zone_state_stream(spark, source, schema, *(str(tmp_path / name / part) for part in ("checkpoint", "staging", "state")), 0.75, 2.0, *limit).collect()
    together, single = run("together"), run("single", 1)
    assert together == single and len(together) == 12
    assert batches(tmp_path / "together" / "checkpoint") < 3 < batches(tmp_path / "single" / "checkpoint")


def test_tick_counts_take_waiting_files_together(spark, tmp_path):
    """Made-up pickups in six files."""
    source, columns = str(tmp_path / "in"), "PULocationID bigint, lpep_pickup_datetime timestamp_ntz"
    for k in range(6):
        spark.createDataFrame([(7, AT), (k, AT)], columns).coalesce(1).write.mode("append").parquet(source)
    run = lambda name, **limit: trips.zone_tick_counts_stream(
        spark, source, spark.createDataFrame([], columns).schema, *(str(tmp_path / name / part) for part in ("checkpoint", "sink", "closed")), **limit).collect()
    together, single = run("together"), run("single", files_per_batch=1)
    assert together == single and {r.zone_id: r.pickups for r in together} == {7: 6} | dict.fromkeys(range(6), 1)
    assert batches(tmp_path / "together" / "checkpoint") < 3 < batches(tmp_path / "single" / "checkpoint")
