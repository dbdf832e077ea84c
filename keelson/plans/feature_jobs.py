"""One feature table for training and for later batches, with every fitted value from the reference month."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.joins import attach_row
from keelson.operators import features
from keelson.plans.taxi_checks import CURRENT_MONTH, REFERENCE_MONTH, month
from keelson.session import work_dir
from keelson.sources.sinks import write_table

ENCODED_ZONES = {"PULocationID": "pu_zone_tip", "DOLocationID": "do_zone_tip"}
PRIOR_ROWS = 10.0


def card_trips(trips: DataFrame) -> DataFrame:
    """Trips paid by card, with the tip as label."""
    return trips.where(F.col("payment_type") == 1).withColumn("label", F.coalesce("tip_amount", F.lit(0.0)))


def fit_trip_features(reference: DataFrame, path: str) -> None:
    """Save what later batches need: cap, median and mean tip in ``values``, tips per zone in ``zones``."""
    spark = reference.sparkSession
    reference.agg(F.percentile("trip_distance", F.lit(0.995)).alias("distance_cap"),
                  F.percentile("passenger_count", F.lit(0.5)).alias("passenger_median"),
                  F.avg("label").alias("mean_tip")).write.parquet(os.path.join(path, "values"))
    values = spark.read.parquet(os.path.join(path, "values"))
    zones = reference.select("label", F.explode(F.create_map(*[x for c in ENCODED_ZONES for x in (F.lit(c), F.col(c))])).alias("column", "zone"))
    sums = attach_row(zones.groupBy("column", "zone").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("s")), values)
    encoding = (F.col("s") + PRIOR_ROWS * F.col("mean_tip")) / (F.col("n") + PRIOR_ROWS)
    sums.select("column", "zone", encoding.alias("encoding")).write.parquet(os.path.join(path, "zones"))


def apply_trip_features(trips: DataFrame, path: str) -> DataFrame:
    """Model-ready features of card trips, from the values saved under ``path``."""
    spark = trips.sparkSession
    rows = attach_row(trips, spark.read.parquet(os.path.join(path, "values")))
    zones = spark.read.parquet(os.path.join(path, "zones"))
    for column, name in ENCODED_ZONES.items():
        own = zones.where(F.col("column") == column).select(F.col("zone").alias(column), F.col("encoding").alias(name))
        rows = rows.join(own, column, "left").withColumn(name, F.coalesce(name, "mean_tip"))
    distance = F.when(F.col("trip_distance").isNotNull(), F.least(F.greatest("trip_distance", F.lit(0.0)), "distance_cap"))
    pickup = F.col("lpep_pickup_datetime")
    return rows.select("trip_id", F.month(pickup).alias("pickup_month"), F.weekday(pickup).alias("pickup_weekday"),
                       F.hour(pickup).alias("pickup_hour"), *ENCODED_ZONES.values(), F.log1p(distance).alias("log_distance"),
                       F.coalesce("passenger_count", "passenger_median").alias("passenger_count"), "label")


def build_trip_features(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_MONTH, batch: str = CURRENT_MONTH,
                        out_dir: str | None = None) -> DataFrame:
    """The features of both months; their names and types are written as JSON and the fitted values are saved."""
    target = out_dir or work_dir(spark, "trip-features")
    known = card_trips(month(spark, tables_dir, reference))
    fitted = os.path.join(target, "fitted")
    fit_trip_features(known, fitted)
    sides = {"reference": known, "batch": card_trips(month(spark, tables_dir, batch))}
    both = [apply_trip_features(trips, fitted).select(F.lit(side).alias("side"), "*") for side, trips in sides.items()]
    table = both[0].unionByName(both[1])
    columns = json.dumps([{"name": f.name, "type": f.dataType.simpleString()} for f in table.schema])
    write_table(spark.createDataFrame([(columns,)], "value string").coalesce(1), os.path.join(target, "columns"), "text")
    return table


def convert_text_table(table: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Which text columns hold datetimes; the table with those columns converted is written to ``converted``."""
    spark, target = table.sparkSession, out_dir or work_dir(table.sparkSession, "datetimes")
    features.detect_datetimes(table).write.parquet(os.path.join(target, "columns"))
    found = spark.read.parquet(os.path.join(target, "columns"))
    names = [r["column"] for r in found.where("converted").collect()]
    features.convert_datetimes(table, names).write.parquet(os.path.join(target, "converted"))
    return found
