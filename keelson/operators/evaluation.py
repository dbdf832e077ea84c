"""Model evaluation over prediction tables: regression errors, per-slice errors,
confusion counts, per-class reports, exact ROC area, log loss, degradation and
model comparison.  Each metric is one aggregate over the prediction rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.joins import attach_row


def _regression_aggs(label: Column, pred: Column) -> list[Column]:
    e = label - pred
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    ]


def _r2(cols: Sequence[str]) -> list[Column]:
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return [F.col(c) for c in cols] + [r2.alias("r2")]


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """``n, rmse, mae, r2``; r2 is null when the labels have zero variance."""
    row = df.agg(*_regression_aggs(F.col(label).cast("double"), F.col(pred).cast("double")))
    return row.select(*_r2(["n", "rmse", "mae"]))


def slice_metrics(df: DataFrame, by: str, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Per slice: ``n, rmse, mae, r2`` and the 10th, 50th and 90th percentiles of the residuals."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    q = F.percentile(y - p, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    per = df.groupBy(by).agg(*_regression_aggs(y, p), q.alias("_q"))
    return per.select(by, *_r2(["n", "rmse", "mae"]), F.col("_q")[0].alias("resid_p10"),
                      F.col("_q")[1].alias("resid_p50"), F.col("_q")[2].alias("resid_p90")).orderBy(by)


def slice_errors(df: DataFrame, features: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Rows and error of all rows (no feature), and of every value of a feature and of every pair of features.

    One pass with grouping sets: errors are summed before the shuffle.  Returns
    ``feature_a, value_a, feature_b, value_b, n, rmse``; null is a value like any other.
    """
    sets = [[], *([c] for c in features), *([a, b] for i, a in enumerate(features) for b in features[i + 1:])]
    e = F.col(label).cast("double") - F.col(pred).cast("double")
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features], (e * e).alias("_e2"))
    sums = rows.groupingSets(sets, *features).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg("_e2")).alias("rmse"), *[F.grouping(c).alias(f"_out_{c}") for c in features])
    parts = F.filter(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"_out_{c}").alias("out")) for c in features]),
                     lambda part: part["out"] == 0)
    return sums.withColumn("_parts", parts).select(*[
        F.get("_parts", F.lit(i))[field].alias(f"{field}_{name}") for i, name in enumerate("ab") for field in ("feature", "value")], "n", "rmse")


def weak_slices(errors: DataFrame, min_rows: int = 30, tolerance: float = 1.1) -> DataFrame:
    """Slices of at least ``min_rows`` rows with their error relative to all rows; above ``tolerance`` they fail."""
    overall = errors.where(F.col("feature_a").isNull()).select(F.col("rmse").alias("_overall"))
    ratio = F.try_divide(F.col("rmse"), F.col("_overall"))
    return attach_row(errors.where(F.col("feature_a").isNotNull() & (F.col("n") >= min_rows)), overall).select(
        *errors.columns, ratio.alias("rmse_ratio"), F.coalesce(ratio > tolerance, F.lit(False)).alias("failing"))


def confusion_matrix(df: DataFrame, true_col: str, pred_col: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts for every (true, predicted) class pair, zeros included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "true_class int, predicted_class int")
    counts = df.groupBy(F.col(true_col).cast("int").alias("true_class"),
                        F.col(pred_col).cast("int").alias("predicted_class")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["true_class", "predicted_class"], "left").select(
        "true_class", "predicted_class", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    ).orderBy("true_class", "predicted_class")


def classification_report(df: DataFrame, true_col: str, pred_col: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy on every row.

    A ratio with a zero denominator is 0.
    """
    cm = confusion_matrix(df, true_col, pred_col, classes)
    per = cm.groupBy().agg(*[
        x for c in classes for x in (
            F.sum(F.when((F.col("true_class") == c) & (F.col("predicted_class") == c), F.col("count")).otherwise(0)).alias(f"tp{c}"),
            F.sum(F.when(F.col("predicted_class") == c, F.col("count")).otherwise(0)).alias(f"pp{c}"),
            F.sum(F.when(F.col("true_class") == c, F.col("count")).otherwise(0)).alias(f"ap{c}"),
        )
    ], F.sum("count").alias("total"), F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("count"))
                                            .otherwise(0)).alias("correct"))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    rows = []
    for c in classes:
        prec = ratio(F.col(f"tp{c}"), F.col(f"pp{c}"))
        rec = ratio(F.col(f"tp{c}"), F.col(f"ap{c}"))
        f1 = ratio(2 * prec * rec, prec + rec)
        rows.append(per.select(F.lit(str(c)).alias("label"), prec.alias("precision"), rec.alias("recall"),
                               f1.alias("f1"), F.col(f"ap{c}").cast("bigint").alias("support"),
                               ratio(F.col("correct"), F.col("total")).alias("accuracy"), F.lit(len(rows)).alias("_ord")))
    by_class = rows[0]
    for r in rows[1:]:
        by_class = by_class.unionByName(r)
    total = by_class.agg(F.sum("support").alias("_tot"))
    with_tot = attach_row(by_class, total)
    wshare = ratio(F.col("support"), F.col("_tot"))
    macro = with_tot.groupBy().agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("bigint").alias("support"), F.first("accuracy").alias("accuracy"),
        F.lit(len(classes)).alias("_ord"))
    weighted = with_tot.groupBy().agg(
        F.lit("weighted avg").alias("label"), F.sum(F.col("precision") * wshare).alias("precision"),
        F.sum(F.col("recall") * wshare).alias("recall"), F.sum(F.col("f1") * wshare).alias("f1"),
        F.sum("support").cast("bigint").alias("support"), F.first("accuracy").alias("accuracy"),
        F.lit(len(classes) + 1).alias("_ord"))
    return by_class.unionByName(macro).unionByName(weighted).orderBy("_ord").drop("_ord")


# Approximate quantile ranges of the score used to rank scores in parallel.
SCORE_RANGES = 256


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve (ties count half): ``n_pos, n_neg, auc``.

    Rows are reduced to (score, positives, negatives), cut into approximate
    quantile ranges of the score, and the number of negatives below each score
    is a range offset (one row per range, broadcast) plus a running sum inside
    the range, so no single task sees all scores.
    """
    s = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y")).where(
        F.col("s").isNotNull() & F.col("y").isNotNull())
    per = s.groupBy("s").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))
    probs = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    cuts = per.agg(F.percentile_approx("s", probs, 10000).alias("q")).collect()[0]["q"] or []
    splits = [float("-inf")] + sorted({c for c in cuts if c is not None}) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="s", outputCol="_range", handleInvalid="keep").transform(per)
    sums = ranged.groupBy("_range").agg(F.sum("neg").alias("_neg"))
    off = sums.withColumn("_off", F.coalesce(F.sum("_neg").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_neg")
    joined = ranged.join(F.broadcast(off), "_range")
    below = F.col("_off") + F.coalesce(F.sum("neg").over(
        Window.partitionBy("_range").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credit = joined.select((F.col("pos") * (below + F.col("neg") * 0.5)).alias("c"), "pos", "neg")
    tot = credit.agg(F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"),
                     F.sum("c").alias("_c"))
    return tot.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_c") / (F.col("n_pos") * F.col("n_neg")))
        .cast("double").alias("auc"),
    )


def log_loss(df: DataFrame, label: str, logit: str, eps: float = 1e-15) -> DataFrame:
    """Mean binary log loss of clipped probabilities and two-class cross-entropy from logits."""
    z = F.col(logit).cast("double")
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), F.lit(eps)), F.lit(1.0 - eps))
    ll = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    lse = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    ce = lse - F.when(y == 1, z).otherwise(F.lit(0.0))
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(ll).alias("log_loss"),
                  F.avg(ce).alias("cross_entropy"))


def degradation_value(cur: Column, base: Column) -> Column:
    """``(cur - base) / base`` when the base is positive, else null (a fraction, not a percentage)."""
    return F.when(base > 0, (cur - base) / base)


def compare_models(df: DataFrame, label: str, base_pred: str, new_pred: str) -> DataFrame:
    """Both models' RMSE on the same rows, their difference and whether the new one is better."""
    y = F.col(label).cast("double")
    row = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_eval"),
                 F.sqrt(F.avg(F.pow(y - F.col(base_pred), 2))).alias("rmse_base"),
                 F.sqrt(F.avg(F.pow(y - F.col(new_pred), 2))).alias("rmse_new"))
    return row.select("n_eval", "rmse_base", "rmse_new", (F.col("rmse_new") - F.col("rmse_base")).alias("rmse_diff"),
                      F.coalesce(F.col("rmse_new") < F.col("rmse_base"), F.lit(False)).alias("improved"))


PROMOTION_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("champion_version", T.LongType()),
    T.StructField("rmse_champion", T.DoubleType()), T.StructField("rmse_candidate", T.DoubleType()),
    T.StructField("rmse_champion_ref", T.DoubleType()), T.StructField("rmse_candidate_ref", T.DoubleType()),
    T.StructField("decision", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
])


def promotion_decision(batch_preds: DataFrame, ref_preds: DataFrame, gate: DataFrame, null_labels: DataFrame,
                       batch: str, champion_version: int | None, has_champion: bool, label: str = "label",
                       champion: str = "champion", candidate: str = "candidate",
                       min_improvement: float = 0.01, max_ref_regression: float = 0.02) -> DataFrame:
    """A decision row: bootstrap without a champion, else promote when every rule passes.

    Rules: no null label among the batch's rows (``labels_incomplete``, from
    the one-row ``null_labels`` count); the candidate beats the champion by
    ``min_improvement`` (``no_improvement``); it is at most
    ``max_ref_regression`` worse on the reference slice (``unstable``); the
    hard gate accepted the batch (``hard_gate``).
    """
    y = F.col(label).cast("double")
    b = attach_row(batch_preds.agg(
        F.sqrt(F.avg(F.pow(y - F.col(champion), 2))).alias("rmse_champion"),
        F.sqrt(F.avg(F.pow(y - F.col(candidate), 2))).alias("rmse_candidate"),
    ), null_labels)
    r = ref_preds.agg(
        F.sqrt(F.avg(F.pow(y - F.col(champion), 2))).alias("rmse_champion_ref"),
        F.sqrt(F.avg(F.pow(y - F.col(candidate), 2))).alias("rmse_candidate_ref"),
    )
    g = gate.select(F.col("reject").alias("_rejected"))
    row = attach_row(attach_row(b, r), g)
    rules = {
        "hard_gate": F.coalesce(F.col("_rejected"), F.lit(False)),
        "labels_incomplete": F.col("_null_labels") > 0,
        "no_improvement": ~F.coalesce(F.col("rmse_candidate") < F.col("rmse_champion") * (1 - min_improvement), F.lit(False)),
        "unstable": ~F.coalesce(F.col("rmse_candidate_ref") <= F.col("rmse_champion_ref") * (1 + max_ref_regression),
                                F.lit(False)),
    }
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]),
                       lambda x: x.isNotNull())
    if not has_champion:
        decision, reasons_col = F.lit("bootstrap"), F.array().cast("array<string>")
    else:
        decision = F.when(F.size(reasons) == 0, "promote").otherwise("reject")
        reasons_col = reasons
    return row.select(
        F.lit(batch).alias("batch"), F.lit(champion_version).cast("bigint").alias("champion_version"),
        "rmse_champion", "rmse_candidate", "rmse_champion_ref", "rmse_candidate_ref",
        decision.alias("decision"), reasons_col.alias("reasons"),
    )
