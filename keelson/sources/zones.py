"""Zone dimension from a table, a CSV file or GeoJSON feature properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def zone_dimension(zones: DataFrame, id_col: str = "LocationID", zone_col: str = "Zone",
                   borough_col: str = "Borough") -> DataFrame:
    """``LocationID, Zone, Borough``: values as stored, exact copies collapsed, sorted by id."""
    return (
        zones.select(
            F.col(id_col).cast("bigint").alias("LocationID"),
            F.col(zone_col).alias("Zone"),
            F.col(borough_col).alias("Borough"),
        )
        .distinct()
        .orderBy("LocationID", F.col("Zone").asc_nulls_last(), F.col("Borough").asc_nulls_last())
    )


def zones_from_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Zone rows from the ``properties`` of every GeoJSON feature (geometry is ignored)."""
    raw = spark.read.option("multiLine", True).json(path)
    props = raw.select(F.explode("features").alias("f")).select("f.properties.*")
    renamed = props
    for src, dst in (("location_id", "LocationID"), ("zone", "Zone"), ("borough", "Borough")):
        if src in props.columns and dst not in props.columns:
            renamed = renamed.withColumnRenamed(src, dst)
    return zone_dimension(renamed.withColumn("LocationID", F.col("LocationID").cast("string").try_cast("double")))
