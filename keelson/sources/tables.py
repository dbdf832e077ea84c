"""Table readers: one Parquet file or folder per table, CSV by suffix, sliced trips."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import INTEGRAL_TYPES, file_slice, nan_to_null, slice_filter
from keelson.session import path_exists

DEFAULT_MONTHS = ("01", "04", "08")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table and normalise floating-point NaN to null."""
    return nan_to_null(spark.read.parquet(table_path(tables_dir, name)))


def _typed(c: str, dtype: T.DataType) -> Column:
    """A text column as ``dtype``; what does not parse is null.  Whole numbers may be written with a fraction of 0."""
    text = F.when(F.col(c) != "", F.col(c))
    if isinstance(dtype, INTEGRAL_TYPES):
        number = text.try_cast("decimal(38, 6)")
        return F.coalesce(text.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    return text.try_cast(dtype)


def load_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read files delivered as Parquet or CSV into one table, with a ``format`` column in front.

    The suffix, in any case, tells the format.  A missing file or another suffix
    raises and names the path.  CSV files have a header; columns are taken by
    name and cast to ``schema``, so an unreadable datetime is null and its row
    stays, and quoted texts may hold commas, quotes and line breaks.  An empty
    text from a CSV file is null, and so is a column that a file lacks.
    """
    groups: dict[str, list[str]] = {"csv": [], "parquet": []}
    for path in paths:
        suffix = path.rstrip("/").lower().rpartition(".")[2]
        if suffix not in groups:
            raise ValueError(f"unsupported file type: {path}")
        if not path_exists(spark, path):
            raise FileNotFoundError(path)
        groups[suffix].append(path)
    parts = [spark.createDataFrame([], T.StructType([T.StructField("format", T.StringType()), *schema.fields]))]
    if groups["parquet"]:
        rows = spark.read.option("mergeSchema", True).parquet(*groups["parquet"])
        parts.append(rows.select(F.lit("parquet").alias("format"), *[
            (F.col(f.name).try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]))
    for path in groups["csv"]:  # each file has its own header
        rows = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
        parts.append(rows.select(F.lit("csv").alias("format"), *[
            (_typed(f.name, f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]))
    return reduce(DataFrame.unionByName, parts)


def with_slice(df: DataFrame, source_col: str = "source_file", name: str = "slice") -> DataFrame:
    """Add the two-character slice label of each row's file."""
    return df.withColumn(name, file_slice(source_col))


def trip_slice(trips: DataFrame, label: str) -> DataFrame:
    """Rows of one monthly file, by a predicate the Parquet scan can use."""
    return trips.where(slice_filter([label]))


def load_slices(trips: DataFrame, months: Iterable[str] = DEFAULT_MONTHS) -> DataFrame:
    """Rows of the listed monthly files with a ``slice`` column after ``trip_id``.

    Listed months without rows are skipped; if none of them has rows, it fails.
    """
    labels = list(months)
    picked = trips.where(slice_filter(labels))
    if not picked.limit(1).collect():
        raise FileNotFoundError(f"no trip rows for any of the months {labels}")
    cols = trips.columns
    first = cols[:1]
    rest = cols[1:]
    return picked.select(*first, file_slice("source_file").alias("slice"), *rest)


def scan_shards(spark: SparkSession, path: str) -> DataFrame:
    """Files, rows and bytes of every shard of a folder partitioned by ``shard``."""
    rows = spark.read.parquet(path).select("shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    files = rows.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
    return files.groupBy("shard").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows"), F.sum("size").alias("bytes")).orderBy("shard")
