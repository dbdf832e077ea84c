"""Integrity checks of a table slice: schema, missing values, duplicates, ranges,
domains, durations, negative values, constant columns and unknown keys.

Counts are soft: a check reports counts and shares and never raises.  Each
check is one aggregate over the slice (value-level checks first reduce to
``(column, value, count)`` rows with a map-side partial aggregate), so the
work is a single pass plus at most one shuffle whatever the slice size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import INTEGRAL_TYPES, NUMERIC_TYPES, canonical_text, duration_minutes, share, type_family, type_name
from keelson.functions.joins import attach_row, bounded_broadcast

# Expected trip schema: column name -> Spark type name.
TRIP_SCHEMA = {
    "VendorID": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "RatecodeID": "double",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "string",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
}

# Inclusive plausible ranges of trip columns.
TRIP_RANGES = {
    "trip_distance": (0.0, 200.0),
    "fare_amount": (0.0, 500.0),
    "tip_amount": (0.0, 200.0),
    "tolls_amount": (0.0, 200.0),
    "total_amount": (0.0, 1000.0),
    "passenger_count": (0.0, 10.0),
    "duration_min": (0.0, 360.0),
}

# Allowed code values of trip columns.
TRIP_DOMAINS = {
    "store_and_fwd_flag": ["Y", "N"],
    "payment_type": [1, 2, 3, 4, 5, 6],
    "trip_type": [1, 2],
    "RatecodeID": [1, 2, 3, 4, 5, 6],
}

TRIP_KEY_COLUMNS = ("PULocationID", "DOLocationID")
MAX_DURATION_MIN = 360.0

_NAME_TO_TYPE = {
    "tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "string": T.StringType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(),
}


def _family_of_name(name: str) -> str:
    dtype = _NAME_TO_TYPE.get(name)
    return type_family(dtype) if dtype is not None else name


def schema_check(df: DataFrame, expected: Mapping[str, str] = TRIP_SCHEMA) -> DataFrame:
    """Compare columns and types with a contract of ``name -> Spark type name``.

    One row per column of the contract or the slice: ``status`` ok, missing
    or extra; ``family_ok`` and ``exact_match`` only for ok columns.  Works on
    the schema alone; no data is read.
    """
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows = []
    for name, exp in expected.items():
        if name in actual:
            act = actual[name]
            rows.append((name, "ok", exp, act, _family_of_name(exp) == _family_of_name(act), exp == act))
        else:
            rows.append((name, "missing", exp, None, None, None))
    for name, act in actual.items():
        if name not in expected:
            rows.append((name, "extra", None, act, None, None))
    schema = T.StructType([
        T.StructField("column", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("expected_type", T.StringType(), True),
        T.StructField("actual_type", T.StringType(), True),
        T.StructField("family_ok", T.BooleanType(), True),
        T.StructField("exact_match", T.BooleanType(), True),
    ])
    return df.sparkSession.createDataFrame(rows, schema)


def value_counts_long(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, value, n)``: rows per distinct value of every column, null included.

    Values are compared by their canonical text (numbers by value, text
    exactly).  The partial aggregate runs before the shuffle, so each task
    ships at most one row per distinct value it saw.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else list(df.columns)
    wide = df.select(*[canonical_text(F.col(c), types[c]).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _column_order(spark, columns: Sequence[str], extra: Mapping[str, Sequence] | None = None) -> DataFrame:
    fields = [T.StructField("column", T.StringType(), False), T.StructField("_ord", T.IntegerType(), False)]
    rows = [(c, i) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, T.StructType(fields))


def missingness(df: DataFrame) -> DataFrame:
    """Per column: type, missing count and share of all rows, distinct values with null counted once."""
    spark = df.sparkSession
    counts = value_counts_long(df)
    per = counts.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.sum("n").alias("rows"),
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_distinct"),
    )
    types = [(f.name, type_name(f.dataType), i) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(types, "column string, type string, _ord int")
    out = meta.join(per, "column", "left").select(
        "column",
        "type",
        "_ord",
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double")).alias("missing_frac"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )
    return out.orderBy("_ord").drop("_ord")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``n_rows``, rows beyond the first of each identical group, and their share."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).withColumn("duplicate_frac", F.col("duplicate_rows") / F.greatest(F.col("n_rows"), F.lit(1)).cast("double"))


def with_duration(df: DataFrame, start: str = "lpep_pickup_datetime", end: str = "lpep_dropoff_datetime",
                  name: str = "duration_min") -> DataFrame:
    """Add signed fractional minutes between two timestamps when both columns exist."""
    if start in df.columns and end in df.columns:
        return df.withColumn(name, duration_minutes(start, end))
    return df


def range_check(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]] = TRIP_RANGES) -> DataFrame:
    """Share of non-null values outside inclusive bounds, with min and max, per present column.

    With no non-null value the share is 1.0.  One aggregate for all columns.
    """
    src = with_duration(df)
    cols = [c for c in bounds if c in src.columns]
    if not cols:
        return src.sparkSession.createDataFrame([], _RANGE_SCHEMA)
    aggs = []
    for c in cols:
        lo, hi = bounds[c]
        x = F.col(c).cast("double")
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (x < F.lit(float(lo)))
        if hi is not None:
            bad = bad | (x > F.lit(float(hi)))
        aggs += [F.count(x).alias(f"{c}__n"), F.count_if(bad).alias(f"{c}__bad"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = src.agg(*aggs)
    stack = ", ".join(
        f"'{c}', cast({_lit(bounds[c][0])} as double), cast({_lit(bounds[c][1])} as double), `{c}__n`, `{c}__bad`, `{c}__min`, `{c}__max`"
        for c in cols
    )
    long = row.selectExpr(f"stack({len(cols)}, {stack}) as (column, lo, hi, n_valid, bad, min, max)")
    return long.select(
        "column", "lo", "hi",
        F.col("n_valid").cast("bigint").alias("n_valid"),
        F.col("bad").cast("bigint").alias("bad"),
        F.when(F.col("n_valid") > 0, F.col("bad") / F.col("n_valid")).otherwise(F.lit(1.0)).cast("double").alias("bad_frac"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


_RANGE_SCHEMA = ("column string, lo double, hi double, n_valid bigint, bad bigint, bad_frac double, "
                 "min double, max double")


def _lit(v: float | None) -> str:
    return "NULL" if v is None else repr(float(v))


def domain_check(df: DataFrame, domains: Mapping[str, Sequence] = TRIP_DOMAINS) -> DataFrame:
    """Non-null values outside the allowed set: count, share of all rows, distinct non-null values.

    Numeric codes compare by value (1.0 equals 1); text compares exactly.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in domains if c in types]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, bad_count bigint, bad_frac double, n_unique bigint")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        allowed = domains[c]
        if isinstance(types[c], NUMERIC_TYPES):
            x = F.col(c).cast("double")
            ok = x.isin([float(v) for v in allowed])
        else:
            x = F.col(c).cast("string")
            ok = x.isin([str(v) for v in allowed])
        aggs += [F.count_if(x.isNotNull() & ~ok).alias(f"{c}__bad"),
                 F.count_distinct(canonical_text(F.col(c), types[c])).alias(f"{c}__u")]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__bad`, `{c}__u`" for c in cols)
    long = row.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column, bad_count, n_unique)")
    return long.select(
        "column",
        F.col("bad_count").cast("bigint").alias("bad_count"),
        share(F.col("bad_count"), F.col("__rows")).alias("bad_frac"),
        F.col("n_unique").cast("bigint").alias("n_unique"),
    )


def duration_check(df: DataFrame, max_minutes: float = MAX_DURATION_MIN) -> DataFrame:
    """Shares of all rows with negative, over-limit and missing durations."""
    d = duration_minutes()
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d < 0).alias("negative"),
        F.count_if(d > F.lit(max_minutes)).alias("over_6h"),
        F.count_if(d.isNull()).alias("missing"),
    )
    long = row.selectExpr("rows", "stack(3, 'negative', negative, 'over_6h', over_6h, 'missing', missing) as (check, bad_count)")
    return long.select("check", F.col("bad_count").cast("bigint").alias("bad_count"),
                       share(F.col("bad_count"), F.col("rows")).alias("bad_frac"))


def negative_values(df: DataFrame, exclude: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Per numeric column: negatives and their share of all rows, worst first."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c) < 0).alias(f"{c}__neg") for c in cols]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__neg`" for c in cols)
    long = row.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column, negatives)")
    out = long.select("column", F.col("negatives").cast("bigint").alias("negatives"),
                      share(F.col("negatives"), F.col("__rows")).alias("neg_frac"))
    return out.orderBy(F.col("neg_frac").desc(), F.col("column").asc())


def constant_columns(df: DataFrame, near_share: float = 0.995) -> DataFrame:
    """Flag constant (at most one distinct value), near-constant and non-numeric columns."""
    spark = df.sparkSession
    counts = value_counts_long(df).where(F.col("value").isNotNull())
    per = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )
    meta = spark.createDataFrame(
        [(f.name, isinstance(f.dataType, NUMERIC_TYPES), i) for i, f in enumerate(df.schema.fields)],
        "column string, numeric boolean, _ord int",
    )
    out = meta.join(per, "column", "left").select(
        "column",
        "_ord",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("top_share").cast("double").alias("top_share"),
        (F.coalesce("n_distinct", F.lit(0)) <= 1).alias("constant"),
        F.coalesce(F.col("top_share") >= F.lit(near_share), F.lit(False)).alias("near_constant"),
        "numeric",
    )
    return out.orderBy("_ord").drop("_ord")


def unknown_keys(df: DataFrame, lookup: DataFrame, columns: Sequence[str] = TRIP_KEY_COLUMNS,
                 lookup_key: str = "LocationID") -> DataFrame:
    """Share of non-null keys (truncated to integers) absent from a lookup.

    Keys are first reduced to ``(column, key, rows)``, so the join sees one
    row per distinct key instead of one per fact row.
    """
    cols = [c for c in columns if c in df.columns]
    whole = lambda c: F.col(c) if isinstance(df.schema[c].dataType, INTEGRAL_TYPES) else F.col(c).cast("double")
    long = df.select(*[whole(c).cast("bigint").alias(c) for c in cols]).unpivot(
        [], cols, "column", "key").where(F.col("key").isNotNull())
    per_key = long.groupBy("column", "key").agg(F.count(F.lit(1)).alias("rows"))
    known = bounded_broadcast(lookup.select(F.col(lookup_key).cast("bigint").alias("key")).distinct()
                              .withColumn("_known", F.lit(True)))
    joined = per_key.join(known, "key", "left")
    per = joined.groupBy("column").agg(
        F.sum("rows").alias("keys"),
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(0)).alias("unknown"),
    )
    order = _column_order(df.sparkSession, cols)
    out = order.join(per, "column", "left").select(
        "column", "_ord",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
    ).withColumn("unknown_frac", share(F.col("unknown"), F.col("keys")))
    return out.orderBy("_ord").drop("_ord")


HEADLINE_METRICS = ("schema_missing_cols", "missing_frac_max", "range_worst_bad_frac", "domain_worst_bad_frac",
                    "duration_neg_frac")


def integrity_tables(df: DataFrame, lookup: DataFrame | None = None,
                     expected: Mapping[str, str] = TRIP_SCHEMA) -> dict[str, DataFrame]:
    """The detail table of every integrity check, by name (one row per column or check)."""
    tables = {"schema": schema_check(df, expected), "missingness": missingness(df), "duplicates": duplicate_rows(df),
              "range": range_check(df), "domain": domain_check(df), "duration": duration_check(df)}
    if lookup is not None:
        tables["unknown_keys"] = unknown_keys(df, lookup)
    return tables


def integrity_metrics(df: DataFrame, lookup: DataFrame | None = None, expected: Mapping[str, str] = TRIP_SCHEMA,
                      details: dict | None = None) -> DataFrame:
    """All integrity checks as ``(metric, value, headline)`` rows.

    Each detail table is stored in ``details`` (when given) so callers can
    write them out.
    """
    tables = integrity_tables(df, lookup, expected)
    if details is not None:
        details.update(tables)
    return summarize_integrity(tables)


def summarize_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(metric, value, headline)`` rows from the detail tables of ``integrity_tables``.

    The detail tables are small (one row per column or check), so a job that
    has already written them can summarise the written copies without
    scanning the batch again.
    """
    schema, miss, dup = tables["schema"], tables["missingness"], tables["duplicates"]
    rng, dom, dur = tables["range"], tables["domain"], tables["duration"]
    parts = [
        schema.agg(
            F.count_if(F.col("status") == "missing").cast("double").alias("schema_missing_cols"),
            F.count_if(F.col("status") == "extra").cast("double").alias("schema_extra_cols"),
            F.count_if((F.col("status") == "ok") & ~F.col("family_ok")).cast("double").alias("schema_bad_family_dtypes"),
            F.count_if((F.col("status") == "ok") & ~F.col("exact_match")).cast("double").alias("schema_bad_exact_dtypes"),
        ),
        miss.agg(F.avg("missing_frac").alias("missing_frac_mean"), F.max("missing_frac").alias("missing_frac_max")),
        dup.select(F.col("duplicate_rows").cast("double").alias("duplicate_rows"),
                   F.col("duplicate_frac").alias("duplicate_rows_frac")),
        rng.agg(F.max("bad_frac").alias("range_worst_bad_frac"),
                F.count_if(F.col("bad_frac") > 0).cast("double").alias("range_any_bad_cols")),
        dom.agg(F.max("bad_frac").alias("domain_worst_bad_frac"),
                F.count_if(F.col("bad_count") > 0).cast("double").alias("domain_any_bad_cols")),
        dur.agg(
            F.max(F.when(F.col("check") == "negative", F.col("bad_frac"))).alias("duration_neg_frac"),
            F.max(F.when(F.col("check") == "over_6h", F.col("bad_frac"))).alias("duration_over_6h_frac"),
            F.max(F.when(F.col("check") == "missing", F.col("bad_frac"))).alias("duration_nan_frac"),
        ),
    ]
    if "unknown_keys" in tables:
        parts.append(tables["unknown_keys"].agg(*[
            F.max(F.when(F.col("column") == c, F.col("unknown_frac"))).alias(f"{c}_unknown_frac")
            for c in TRIP_KEY_COLUMNS
        ]))
    long = None
    for p in parts:
        one = p.select(*[F.col(c).cast("double").alias(c) for c in p.columns]).unpivot([], p.columns, "metric", "value")
        long = one if long is None else long.unionByName(one)
    return long.select("metric", F.col("value").cast("double").alias("value"),
                       F.col("metric").isin(list(HEADLINE_METRICS)).alias("headline"))


def hard_gate(df: DataFrame, batch: str, expected: Mapping[str, str] = TRIP_SCHEMA, tolerance: float = 0.01,
              target: str = "tip_amount", start: str = "lpep_pickup_datetime",
              end: str = "lpep_dropoff_datetime") -> DataFrame:
    """Reject a batch, with sorted reasons, on hard integrity failures.

    Rules: a missing expected column; a share of rows with a null or reversed
    pickup/dropoff above ``tolerance``; a share of null targets above it; any
    range column with a bad share above it.  Shares are over all rows.
    """
    missing_cols = [c for c in expected if c not in df.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    if start in df.columns and end in df.columns:
        bad_time = F.col(start).isNull() | F.col(end).isNull() | (F.col(end) < F.col(start))
        aggs.append(F.count_if(bad_time).alias("bad_time"))
    else:
        aggs.append(F.lit(0).alias("bad_time"))
    aggs.append(F.count_if(F.col(target).isNull()).alias("null_target") if target in df.columns
                else F.count(F.lit(1)).alias("null_target"))
    counts = df.agg(*aggs)
    worst = range_check(df).agg(F.max("bad_frac").alias("worst"))
    rules = attach_row(counts, worst).select(
        F.lit(bool(missing_cols)).alias("missing_columns"),
        (share(F.col("bad_time"), F.col("rows")) > tolerance).alias("invalid_datetimes"),
        (share(F.col("null_target"), F.col("rows")) > tolerance).alias("missing_target"),
        F.coalesce(F.col("worst") > tolerance, F.lit(False)).alias("impossible_values"),
    )
    names = ["impossible_values", "invalid_datetimes", "missing_columns", "missing_target"]
    reasons = F.filter(
        F.array(*[F.when(F.col(n), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return rules.select(F.lit(batch).alias("batch"), (F.size(reasons) > 0).alias("reject"),
                        F.array_sort(reasons).alias("reasons"))


def null_shares(df: DataFrame) -> DataFrame:
    """``(column, frac, _ord)``: share of null values over all rows per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in df.columns]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {i}, `{c}__null`" for i, c in enumerate(df.columns))
    long = row.selectExpr("__rows", f"stack({len(df.columns)}, {stack}) as (column, _ord, nulls)")
    return long.select("column", "_ord", F.try_divide(F.col("nulls").cast("double"), F.col("__rows").cast("double")).alias("frac"))


def missingness_spike(ref: DataFrame, cur: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per shared column: null shares of both sides, their increase, and a warning flag."""
    shared = [c for c in cur.columns if c in ref.columns]
    r = null_shares(ref.select(*shared)).select("column", F.col("frac").alias("ref_frac"))
    c = null_shares(cur.select(*shared)).select("column", "_ord", F.col("frac").alias("cur_frac"))
    out = c.join(r, "column").withColumn("increase", F.col("cur_frac") - F.col("ref_frac"))
    out = out.withColumn("warn", F.coalesce(F.col("increase") > threshold, F.lit(False)))
    return out.orderBy("_ord").select("column", "ref_frac", "cur_frac", "increase", "warn")


def unseen_categories(ref: DataFrame, cur: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current values never seen in the reference, per column, with rows and share of current rows."""
    cols = [c for c in columns if c in ref.columns and c in cur.columns]
    types = {f.name: f.dataType for f in cur.schema.fields}

    def long(df: DataFrame, side: str) -> DataFrame:
        wide = df.select(*[canonical_text(F.col(c), types[c]).alias(c) for c in cols])
        return wide.unpivot([], cols, "column", "value").where(F.col("value").isNotNull()).withColumn("side", F.lit(side))

    both = long(ref, "ref").unionByName(long(cur, "cur"))
    counts = both.groupBy("column", "value").agg(
        F.count_if(F.col("side") == "ref").alias("rc"), F.count_if(F.col("side") == "cur").alias("rows"))
    n_cur = cur.agg(F.count(F.lit(1)).alias("n_cur"))
    unseen = attach_row(counts.where((F.col("rc") == 0) & (F.col("rows") > 0)), n_cur)
    return unseen.select(
        "column", "value", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.col("n_cur")).cast("double").alias("row_share"),
    ).orderBy("column", "value")
