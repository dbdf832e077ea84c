"""All monthly deliveries settled into one archive: each trip once, under the month it was driven."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.joins import attach_row
from keelson.operators.quality import TRIP_RANGES, with_duration
from keelson.plans.taxi_checks import trips
from keelson.session import work_dir

PICKUP, DROPOFF = "lpep_pickup_datetime", "lpep_dropoff_datetime"


def broken_rules(year: Column) -> Column:
    """Sorted names of the rules that a trip breaks; ``year`` is the archive's year, and a null breaks no bound."""
    outside = [F.coalesce(~F.col(c).between(low, high), F.lit(False)) for c, (low, high) in TRIP_RANGES.items()]
    rules = {
        "impossible_values": F.greatest(*outside),
        "invalid_datetimes": F.col(DROPOFF).isNull() | (F.col(DROPOFF) < F.col(PICKUP)),
        "wrong_year": F.year(PICKUP) != year,
    }
    return F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))


def settle_trips(deliveries: DataFrame) -> DataFrame:
    """One row per ``trip_id`` with its number of ``copies``; rows with one id are copies of one trip."""
    columns = [c for c in deliveries.columns if c != "trip_id"]
    once = deliveries.groupBy("trip_id").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*columns)).alias("trip"))
    return once.select("trip_id", "trip.*", "copies")


def build_trip_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of every trip: its copies, its month and the rules it breaks.

    Trips that break none are written to ``archive`` by pickup month, the others
    to ``quarantine``; ``report`` counts each file's rows.
    """
    target = out_dir or work_dir(spark, "trip-archive")
    settle_trips(trips(spark, tables_dir)).write.parquet(os.path.join(target, "settled"))
    settled = spark.read.parquet(os.path.join(target, "settled"))
    years = settled.groupBy(F.year(PICKUP).alias("year")).agg(F.count(F.lit(1)).alias("n"))
    top = years.agg(F.min_by("year", F.struct(-F.col("n"), F.col("year"))).alias("archive_year"))
    judged = with_duration(attach_row(settled, top)).withColumn("reasons", broken_rules(F.col("archive_year"))).withColumn(
        "pickup_month", F.date_format(PICKUP, "yyyy-MM")).drop("archive_year", "duration_min")
    kept = F.size("reasons") == 0
    judged.where(kept).drop("copies", "reasons").write.partitionBy("pickup_month").parquet(os.path.join(target, "archive"))
    judged.where(~kept).drop("copies").write.parquet(os.path.join(target, "quarantine"))
    judged.groupBy("source_file").agg(
        F.sum("copies").alias("delivered"), F.sum(F.col("copies") - 1).alias("repeated"), F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("quarantined")).write.parquet(os.path.join(target, "report"))
    return judged.select("trip_id", "source_file", "copies", "pickup_month", "reasons")
