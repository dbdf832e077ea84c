from pyspark.sql import functions as F

from keelson.operators import demand
from keelson.plans import demand_jobs


def test_replay_counts_equal_direct_grouping(spark, sf):
    _, _, table, rows = demand_jobs.build_replay(spark, sf)
    direct = rows.groupBy(F.col("PULocationID").alias("zone_id"), demand.tick_start("lpep_pickup_datetime").alias("t")) \
        .agg(F.count("*").alias("direct"))
    got = table.where("pickups > 0").select("zone_id", F.col("tick_start").alias("t"), "pickups")
    joined = got.join(direct, ["zone_id", "t"], "left")
    assert joined.where(F.col("direct").isNull() | (F.col("direct") != F.col("pickups"))).count() == 0
    assert table.groupBy("zone_id").count().select("count").distinct().count() == 1


def test_first_arrival_wins(spark):
    # made-up reports for the test: a retry with another decision arrives later
    rows = [(1, "r", 7, 5, "2020-05-01 00:00:02", "OK"), (2, "r", 7, 5, "2020-05-01 00:00:01", "NEED"),
            (3, "r", 7, 5, "2020-05-01 00:00:01", "OK")]
    df = spark.createDataFrame(rows, "report_id long, run_id string, zone_id long, tick_id long, t string, decision string") \
        .withColumn("arrived_at", F.col("t").cast("timestamp_ntz"))
    out = demand.first_arrivals(df).collect()[0]
    assert (out["report_id"], out["decision"]) == (2, "NEED")


def test_stream_state_equals_batch_state(spark, sf, tmp_path):
    from keelson.plans import stream_jobs

    stream = sorted(tuple(r) for r in stream_jobs.stream_zone_state(spark, sf, str(tmp_path)).collect())
    batch = sorted(tuple(r) for r in demand_jobs.zone_state(spark, sf).collect())
    assert stream == batch
    again = sorted(tuple(r) for r in stream_jobs.stream_zone_state(spark, sf, str(tmp_path)).collect())
    assert again == batch


def test_finalized_decisions_are_the_written_ones(spark, sf, tmp_path):
    rows = demand_jobs.zone_replay_finalize(spark, sf, out_dir=str(tmp_path))
    direct = demand.final_decisions(demand_jobs.labelled_reports(spark, sf))
    assert rows.dtypes == direct.dtypes
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, direct.collect()))
    assert any(str(tmp_path) in f for f in rows.inputFiles())
