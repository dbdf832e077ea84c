"""Distribution drift between a reference and a current slice.

Both sides are reshaped to long ``(side, feature, value)`` rows once, so every
feature is handled by the same few aggregates instead of one job per column:
one aggregate for the reference quantile edges, one for the bin counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import NUMERIC_TYPES, canonical_text

PSI_MIN_VALUES = 50
PSI_EPS = 1e-6
JSD_EPS = 1e-8
EDGE_STEP = 1e-9


def _feature_list(spark, names: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType(), False), T.StructField("_ord", T.IntegerType(), False)])
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], schema)


def _long_numeric(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    """Finite, non-null values of the columns as ``(side, feature, value)`` rows."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "feature", "value")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    return long.where(finite).withColumn("side", F.lit(side))


def repaired_edges(q: Column) -> Column:
    """Make a sorted edge array strictly increasing, left to right.

    Each edge not above its (already repaired) predecessor becomes that
    predecessor plus ``EDGE_STEP``; tied edges are never merged.
    """
    rest = F.slice(q, 2, F.size(q) - 1)

    def step(acc: Column, x: Column) -> Column:
        prev = F.element_at(acc, -1)
        nxt = F.when(x <= prev, prev + F.lit(EDGE_STEP)).otherwise(x)
        return F.concat(acc, F.array(nxt))

    return F.aggregate(rest, F.array(F.element_at(q, 1)), step)


def psi_numeric(ref: DataFrame, cur: DataFrame, columns: Sequence[str], bins: int = 10,
                approx_accuracy: int | None = None) -> DataFrame:
    """Population Stability Index per column on reference-quantile bins.

    Edges are the ``bins + 1`` linearly interpolated reference quantiles
    (or ``percentile_approx`` edges when ``approx_accuracy`` is given, for
    inputs too large for exact quantiles), repaired to be strictly increasing;
    the outer edges are then opened to infinity and a value's bin is the number
    of interior edges at or below it.  Shares of every bin, empty ones included,
    are clipped to ``[1e-6, 1]`` and renormalised.  Fewer than 50 finite values
    on either side gives a null PSI.  Output: ``feature, n_ref, n_cur, psi``.
    """
    spark = ref.sparkSession
    cols = list(columns)
    features = _feature_list(spark, cols)
    long = _long_numeric(ref, "ref", cols).unionByName(_long_numeric(cur, "cur", cols))
    probs = [i / bins for i in range(bins + 1)]
    ref_long = long.where(F.col("side") == "ref")
    if approx_accuracy is None:
        q = F.percentile("value", F.array(*[F.lit(p) for p in probs]))
    else:
        q = F.percentile_approx("value", probs, approx_accuracy)
    edges = (
        ref_long.groupBy("feature").agg(q.alias("q"))
        .withColumn("edges", repaired_edges(F.col("q")))
        .select("feature", F.slice("edges", 2, bins - 1).alias("interior"))
    )
    # One row per feature: bounded by the number of columns, so broadcast.
    binned = long.join(F.broadcast(edges), "feature", "left").withColumn(
        "bin", F.coalesce(F.size(F.filter("interior", lambda e: e <= F.col("value"))), F.lit(0))
    )
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "ref").alias("ref_c"),
        F.count_if(F.col("side") == "cur").alias("cur_c"),
    )
    grid = features.select("feature", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    cells = grid.join(counts, ["feature", "bin"], "left").fillna(0, ["ref_c", "cur_c"])
    w = Window.partitionBy("feature")
    cells = cells.withColumn("n_ref", F.sum("ref_c").over(w)).withColumn("n_cur", F.sum("cur_c").over(w))

    def clipped(c: str, n: str) -> Column:
        raw = F.coalesce(F.try_divide(F.col(c).cast("double"), F.col(n).cast("double")), F.lit(0.0))
        return F.least(F.greatest(raw, F.lit(PSI_EPS)), F.lit(1.0))

    cells = cells.withColumn("p", clipped("ref_c", "n_ref")).withColumn("q", clipped("cur_c", "n_cur"))
    cells = cells.withColumn("p", F.col("p") / F.sum("p").over(w)).withColumn("q", F.col("q") / F.sum("q").over(w))
    per = cells.groupBy("feature").agg(
        F.first("n_ref").alias("n_ref"),
        F.first("n_cur").alias("n_cur"),
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi_raw"),
    )
    enough = (F.col("n_ref") >= PSI_MIN_VALUES) & (F.col("n_cur") >= PSI_MIN_VALUES)
    out = features.join(per, "feature", "left").select(
        "feature",
        "_ord",
        F.coalesce("n_ref", F.lit(0)).cast("bigint").alias("n_ref"),
        F.coalesce("n_cur", F.lit(0)).cast("bigint").alias("n_cur"),
        F.when(enough, F.col("psi_raw")).cast("double").alias("psi"),
    )
    return out.orderBy("_ord").drop("_ord")


def _long_categories(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.select(*[canonical_text(F.col(c), types[c]).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "feature", "value").where(F.col("value").isNotNull()).withColumn(
        "side", F.lit(side))


def category_divergence(ref: DataFrame, cur: DataFrame, columns: Sequence[str], eps: float = JSD_EPS) -> DataFrame:
    """Jensen-Shannon divergence per categorical column, with distinct counts per side.

    Categories are the union of non-null values of both sides (numbers compare
    by value).  Per side, shares over non-null rows are clipped to ``[eps, 1]``
    and renormalised, so an all-null side becomes uniform; the result is
    ``KL(p, m) / 2 + KL(q, m) / 2`` with natural logs.  No category gives null.
    Output: ``feature, n_categories, jsd, ref_unique, cur_unique``.
    """
    spark = ref.sparkSession
    cols = list(columns)
    features = _feature_list(spark, cols)
    long = _long_categories(ref, "ref", cols).unionByName(_long_categories(cur, "cur", cols))
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "ref").alias("rc"),
        F.count_if(F.col("side") == "cur").alias("cc"),
    )
    w = Window.partitionBy("feature")

    def clipped(c: str) -> Column:
        raw = F.coalesce(F.try_divide(F.col(c).cast("double"), F.sum(c).over(w).cast("double")), F.lit(0.0))
        return F.least(F.greatest(raw, F.lit(eps)), F.lit(1.0))

    shares = counts.withColumn("p", clipped("rc")).withColumn("q", clipped("cc"))
    shares = shares.withColumn("p", F.col("p") / F.sum("p").over(w)).withColumn("q", F.col("q") / F.sum("q").over(w))
    m = (F.col("p") + F.col("q")) / 2
    per = shares.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_categories"),
        (F.sum(F.col("p") * F.log(F.col("p") / m)) / 2 + F.sum(F.col("q") * F.log(F.col("q") / m)) / 2).alias("jsd"),
        F.count_if(F.col("rc") > 0).alias("ref_unique"),
        F.count_if(F.col("cc") > 0).alias("cur_unique"),
    )
    out = features.join(per, "feature", "left").select(
        "feature",
        "_ord",
        F.coalesce("n_categories", F.lit(0)).cast("bigint").alias("n_categories"),
        F.col("jsd").cast("double").alias("jsd"),
        F.coalesce("ref_unique", F.lit(0)).cast("bigint").alias("ref_unique"),
        F.coalesce("cur_unique", F.lit(0)).cast("bigint").alias("cur_unique"),
    )
    return out.orderBy("_ord").drop("_ord")


def js_divergence(ref: DataFrame, cur: DataFrame, columns: Sequence[str], eps: float = JSD_EPS) -> DataFrame:
    """``feature, n_categories, jsd`` for categorical columns."""
    return category_divergence(ref, cur, columns, eps).select("feature", "n_categories", "jsd")


def default_roles(ref: DataFrame, cur: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split shared columns into numeric (by the reference type) and categorical."""
    types = {f.name: f.dataType for f in ref.schema.fields}
    shared = [c for c in columns if c in types and c in cur.columns]
    numeric = [c for c in shared if isinstance(types[c], NUMERIC_TYPES)]
    return numeric, [c for c in shared if c not in numeric]


def drift_report(ref: DataFrame, cur: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str],
                 bins: int = 10, approx_accuracy: int | None = None) -> DataFrame:
    """One row per shared column: PSI and means, or JSD and distinct counts.

    Listed columns missing from either side are skipped.  Rows are ordered by
    type, then feature.
    """
    shared = set(ref.columns) & set(cur.columns)
    num = [c for c in numeric_cols if c in shared]
    cat = [c for c in categorical_cols if c in shared]
    parts = []
    if num:
        psi = psi_numeric(ref, cur, num, bins, approx_accuracy)
        means = _means(ref, num, "ref_mean").join(_means(cur, num, "cur_mean"), "feature")
        parts.append(
            psi.join(means, "feature").select(
                "feature", F.lit("numeric").alias("type"), "psi", "ref_mean", "cur_mean",
                F.lit(None).cast("double").alias("jsd"), F.lit(None).cast("bigint").alias("ref_unique"),
                F.lit(None).cast("bigint").alias("cur_unique"),
            )
        )
    if cat:
        div = category_divergence(ref, cur, cat)
        parts.append(
            div.select(
                "feature", F.lit("categorical").alias("type"), F.lit(None).cast("double").alias("psi"),
                F.lit(None).cast("double").alias("ref_mean"), F.lit(None).cast("double").alias("cur_mean"),
                "jsd", "ref_unique", "cur_unique",
            )
        )
    if not parts:
        raise ValueError("no listed column is present on both sides")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("type", "feature")


def _means(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
    return row.unpivot([], list(columns), "feature", name)


def drift_summary(report: DataFrame, psi_alert: float = 0.25) -> DataFrame:
    """Mean and max PSI and JSD ignoring nulls; the number of PSI values above ``psi_alert``."""
    num = F.col("type") == "numeric"
    cat = F.col("type") == "categorical"
    return report.agg(
        F.avg(F.when(num, F.col("psi"))).alias("psi_mean"),
        F.max(F.when(num, F.col("psi"))).alias("psi_max"),
        F.count_if(num & (F.col("psi") > psi_alert)).cast("bigint").alias("psi_gt_0_25"),
        F.avg(F.when(cat, F.col("jsd"))).alias("jsd_mean"),
        F.max(F.when(cat, F.col("jsd"))).alias("jsd_max"),
    )
