import datetime as dt
import os

from pyspark.sql import functions as F

from keelson.streaming.trips import zone_tick_counts_stream

SCHEMA = "PULocationID bigint, lpep_pickup_datetime timestamp_ntz"


def test_counts_do_not_depend_on_arrival(spark, tmp_path):
    """Made-up pickups in three files, the newest first, and a late one after a restart."""
    files = [[(74, dt.datetime(2020, 8, 31, 23, 59)), (74, dt.datetime(2020, 6, 1, 0, 1))],
             [(74, dt.datetime(2020, 3, 5, 10, 14)), (7, dt.datetime(2020, 3, 5, 10, 15)), (7, dt.datetime(2035, 1, 1))],
             [(74, dt.datetime(2020, 3, 5, 10, 0)), (None, dt.datetime(2020, 8, 1))]]
    late = [(7, dt.datetime(2020, 3, 5, 10, 29))]
    source, closed = str(tmp_path / "in"), str(tmp_path / "closed")

    def arrive(number, rows):
        path = f"{source}/part={number}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + number, 1_600_000_000 + number))

    def counts():
        schema = spark.createDataFrame([], SCHEMA).schema
        out = zone_tick_counts_stream(spark, source, schema, str(tmp_path / "checkpoint"), str(tmp_path / "sink"), closed)
        return {(r.zone_id, r.tick_start): r.pickups for r in out.collect()}

    for number, rows in enumerate(files):
        arrive(number, rows)
    first = {(74, dt.datetime(2020, 8, 31, 23, 45)): 1, (74, dt.datetime(2020, 6, 1)): 1, (74, dt.datetime(2020, 3, 5, 10)): 2,
             (7, dt.datetime(2020, 3, 5, 10, 15)): 1, (None, dt.datetime(2020, 8, 1)): 1}
    assert counts() == first
    arrive(9, late)
    assert counts() == counts() == first | {(7, dt.datetime(2020, 3, 5, 10, 15)): 2}
    published = spark.read.parquet(closed).groupBy("zone_id", "tick_start").agg(F.sum("pickups").alias("n")).collect()
    assert {(r.zone_id, r.tick_start): r.n for r in published} == {
        (74, dt.datetime(2020, 6, 1)): 1, (74, dt.datetime(2020, 3, 5, 10)): 2, (7, dt.datetime(2020, 3, 5, 10, 15)): 2}
