"""Column expressions shared by many operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def type_name(dtype: T.DataType) -> str:
    """Spark's own name for a type, e.g. ``bigint`` or ``timestamp_ntz``."""
    return dtype.simpleString()


def type_family(dtype: T.DataType) -> str:
    """Coarse type family used by soft schema checks."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return dtype.typeName()


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of integer and floating-point columns, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into null, so missing has one representation."""
    exprs = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOAT_TYPES):
            exprs.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
            changed = True
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs) if changed else df


def file_slice(col: str | Column = "source_file") -> Column:
    """Slice label of a file name: its last two characters without a ``.parquet`` suffix."""
    c = F.col(col) if isinstance(col, str) else col
    stem = F.regexp_replace(c, r"\.parquet$", "")
    return F.substring(stem, -2, 2)


def slice_filter(labels: Iterable[str], col: str = "source_file") -> Column:
    """Predicate keeping rows whose file slice is one of ``labels``.

    Written with suffix tests so that the predicate reaches the Parquet scan
    (``StringEndsWith`` is pushed down) and row groups of other months are
    skipped from their statistics.
    """
    c = F.col(col)
    cond = None
    for label in labels:
        one = c.endswith(f"{label}.parquet") | (~c.endswith(".parquet") & c.endswith(label))
        cond = one if cond is None else (cond | one)
    return cond if cond is not None else F.lit(False)


def duration_minutes(start: str = "lpep_pickup_datetime", end: str = "lpep_dropoff_datetime") -> Column:
    """Signed, fractional minutes from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)


def hash_draw(seed: int | str, purpose: str, key: str | Column) -> Column:
    """Reproducible uniform draw in [0, 2**32) for a key.

    The first eight hex digits of ``md5('seed:purpose:key')`` read as an
    unsigned integer.  It depends only on the key, never on partitioning, and
    can be reproduced by any engine that has md5.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` or null when the denominator is zero or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share(num: Column, den: Column, empty: float | None = 0.0) -> Column:
    """Ratio with a fixed value for an empty denominator."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(value, F.lit(empty).cast("double")) if empty is not None else value


def canonical_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value that compares by value: whole numbers without a fraction."""
    if isinstance(dtype, INTEGRAL_TYPES):  # a double would merge neighbours above 2**53
        return c.cast("string")
    if isinstance(dtype, NUMERIC_TYPES):
        d = c.cast("double") + F.lit(0.0)
        whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
        return F.when(whole, d.cast("bigint").cast("string")).otherwise(d.cast("string"))
    return c.cast("string")
