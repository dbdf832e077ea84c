"""Experiment analytics over trial curves, trial reports, runs and the alias log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.asof import carry_forward
from keelson.functions.ordering import mean_ranks
from keelson.operators.evaluation import degradation_value


def fold_summary(curves: DataFrame) -> DataFrame:
    """Per (trial, fold): best validation AUC, the first step reaching it, and the AUC at the last step."""
    c = curves.distinct().where(F.col("valid_auc").isNotNull())
    return c.groupBy("study_id", "trial_id", "fold").agg(
        F.max("valid_auc").alias("best_auc"),
        F.min_by("step", F.struct(-F.col("valid_auc"), F.col("step"))).alias("best_step"),
        F.max_by("valid_auc", "step").alias("last_auc"),
    )


def trial_leaderboard(curves: DataFrame) -> DataFrame:
    """Per trial: folds, mean best AUC, half-even rounded mean best step, mean last AUC, rank in study."""
    per = fold_summary(curves).groupBy("study_id", "trial_id").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("best_auc").alias("mean_best_auc"),
        F.bround(F.avg("best_step"), 0).cast("int").alias("mean_best_step"),
        F.avg("last_auc").alias("mean_last_auc"),
    )
    w = Window.partitionBy("study_id").orderBy(F.col("mean_best_auc").desc(), F.col("trial_id").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("study_id", "rank")


def learning_curve(curves: DataFrame) -> DataFrame:
    """Per (trial, step): folds with a row, mean train AUC and mean non-null validation AUC."""
    c = curves.distinct()
    return c.groupBy("trial_id", "step").agg(
        F.first("study_id").alias("study_id"),
        F.count_distinct("fold").cast("int").alias("folds"),
        F.avg("train_auc").alias("train_auc"),
        F.avg("valid_auc").alias("valid_auc"),
    ).orderBy("trial_id", "step")


def median_prune(curves: DataFrame, warmup: int = 10, min_trials: int = 5, final_step: int = 199) -> DataFrame:
    """The first step ``s >= warmup`` where a trial's best value so far is below the median of the
    completed trials' values at ``s`` (the trial itself left out), when at least ``min_trials``
    completed trials have a value there.

    The median of ``C`` values without one of them depends only on the values
    at the few ranks around the middle, so per (study, step) only those are
    kept (at most four), never the whole set.
    """
    c = curves.distinct()
    values = c.groupBy("study_id", "trial_id", "step").agg(F.avg("valid_auc").alias("value"))
    completed = c.where(F.col("step") == final_step).select("study_id", "trial_id").distinct().withColumn(
        "completed", F.lit(True))
    v = values.join(completed, ["study_id", "trial_id"], "left").withColumn(
        "completed", F.coalesce("completed", F.lit(False)))
    cv = v.where(F.col("completed") & F.col("value").isNotNull())
    w_rank = Window.partitionBy("study_id", "step").orderBy("value", "trial_id")
    ranked = cv.withColumn("_j", F.row_number().over(w_rank) - 1).withColumn(
        "_C", F.count(F.lit(1)).over(Window.partitionBy("study_id", "step")))
    lo_keep = F.floor((F.col("_C") - 3) / 2)
    mid = ranked.where((F.col("_j") >= lo_keep) & (F.col("_j") <= lo_keep + 3))
    middle = mid.groupBy("study_id", "step").agg(
        F.first("_C").alias("_C"), F.min(lo_keep).alias("_base"),
        F.map_from_entries(F.collect_list(F.struct("_j", "value"))).alias("_vals"))
    own_rank = ranked.select("study_id", "trial_id", "step", "_j")
    t = v.where(F.col("value").isNotNull())
    w_best = Window.partitionBy("study_id", "trial_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("best", F.max("value").over(w_best))
    t = t.join(middle, ["study_id", "step"], "left").join(own_rank, ["study_id", "trial_id", "step"], "left")
    self_in = F.col("_j").isNotNull()
    n_other = F.col("_C") - F.when(self_in, 1).otherwise(0)
    pos = (n_other - 1) / F.lit(2.0)
    lo = F.floor(pos)
    hi = F.ceil(pos)

    def at(p: Column) -> Column:
        full = F.when(self_in & (p >= F.col("_j")), p + 1).otherwise(p)
        return F.element_at(F.col("_vals"), full.cast("int"))

    median = at(lo) + (pos - lo) * (at(hi) - at(lo))
    prunes = (F.col("step") >= warmup) & (n_other >= min_trials) & (F.col("best") < median)
    first = t.where(F.coalesce(prunes, F.lit(False))).groupBy("study_id", "trial_id").agg(
        F.min("step").cast("int").alias("prune_step"))
    trials = v.select("study_id", "trial_id", "completed").distinct()
    return trials.join(first, ["study_id", "trial_id"], "left").orderBy("study_id", "trial_id")


def report_dedup(reports: DataFrame) -> DataFrame:
    """Per study: attempts, unique and duplicated trials, mean score over attempts, first-write and
    last-write means over trials."""
    order = F.struct(F.col("reported_at"), F.col("attempt"))
    per_trial = reports.groupBy("study_id", "trial_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("score", order).alias("_first"),
        F.max_by("score", order).alias("_last"),
        F.sum("score").alias("_sum"),
        F.count("score").alias("_n"),
    )
    return per_trial.groupBy("study_id").agg(
        F.sum("_rows").cast("bigint").alias("attempts"),
        F.count(F.lit(1)).cast("bigint").alias("unique_trials"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("duplicated_ids"),
        (F.sum("_sum") / F.sum("_n")).alias("attempt_mean"),
        F.avg("_first").alias("first_write_mean"),
        F.avg("_last").alias("last_write_mean"),
    ).orderBy("study_id")


def _step(runs: DataFrame) -> Column:
    return F.col("tags").getItem("pipeline_step")


def latest_model(runs: DataFrame, steps: tuple[str, ...] = ("train", "retrain")) -> DataFrame:
    """Per experiment, the newest finished train or retrain run with a model, and its location."""
    uri = F.col("tags").getItem("model_uri")
    has_uri = uri.isNotNull() & (F.length(uri) > 0)
    cand = runs.where((F.col("status") == "FINISHED") & _step(runs).isin(list(steps))
                      & (has_uri | F.coalesce(F.col("has_model_artifact"), F.lit(False))))
    cand = cand.withColumn("model_uri", F.when(has_uri, uri).otherwise(F.concat(F.lit("runs:/"), "run_id", F.lit("/model"))))
    best = cand.groupBy("experiment_id").agg(
        F.max_by(F.struct("run_id", "start_time", "model_uri"), F.struct("start_time", "run_id")).alias("b"))
    return best.select("experiment_id", "b.run_id", "b.start_time", "b.model_uri").orderBy("experiment_id")


def _metric(name: str) -> Column:
    m = F.col("metrics").getItem(name)
    return F.when(~F.isnan(m), m)


def degradation(runs: DataFrame, threshold: float = 0.10, bucket: str = "week") -> DataFrame:
    """Relative RMSE increase of each monitoring run over the latest earlier training run of its experiment."""
    finished = runs.where(F.col("status") == "FINISHED")
    monitors = finished.where((_step(runs) == "monitor") & _metric("rmse").isNotNull()).select(
        "experiment_id", "run_id", "start_time", _metric("rmse").alias("cur_rmse"),
        F.lit(0).alias("_kind"), F.lit(None).cast("struct<run_id:string,rmse:double>").alias("_fact"))
    trains = finished.where((_step(runs) == "train") & _metric("root_mean_squared_error").isNotNull()).select(
        "experiment_id", "run_id", "start_time", F.lit(None).cast("double").alias("cur_rmse"), F.lit(1).alias("_kind"),
        F.struct(F.col("run_id"), _metric("root_mean_squared_error").alias("rmse")).alias("_fact"))
    # At equal start times a monitoring run sorts first, so only strictly earlier training runs count.
    timeline = monitors.unionByName(trains)
    carried = carry_forward(timeline, ["experiment_id"], ["start_time", "_kind", "run_id"], "_fact", "_base",
                            bucket=F.date_trunc(bucket, "start_time"))
    out = carried.where(F.col("_kind") == 0).select(
        "run_id", "experiment_id", "cur_rmse", F.col("_base.run_id").alias("base_run_id"),
        F.col("_base.rmse").alias("base_rmse"))
    deg = degradation_value(F.col("cur_rmse"), F.col("base_rmse"))
    return out.withColumn("degradation", deg).withColumn(
        "retrain", F.coalesce(F.col("degradation") > threshold, F.lit(False))).orderBy("run_id")


def alias_history(alias_log: DataFrame, model_name: str, alias: str) -> DataFrame:
    """Distinct assignments of one alias with the version each one replaced (its rollback target)."""
    log = alias_log.where((F.col("model_name") == model_name) & (F.col("alias") == alias)).distinct()
    w = Window.partitionBy("model_name", "alias").orderBy("set_at", "version")
    return log.withColumn("rollback_version", F.lag("version").over(w))


def alias_as_of(runs: DataFrame, alias_log: DataFrame, model_name: str = "taxi_tip_000_0", alias: str = "champion",
                step: str = "monitor", bucket: str = "week") -> DataFrame:
    """For each run of a pipeline step, the alias's version at the run's start and its rollback version."""
    hist = alias_history(alias_log, model_name, alias)
    facts = hist.select(F.col("set_at").alias("t"), F.lit(0).alias("_kind"), F.col("version").alias("_v"),
                        F.lit(None).cast("string").alias("run_id"),
                        F.struct(F.col("version"), F.col("rollback_version")).alias("_fact"))
    probes = runs.where(_step(runs) == step).select(
        F.col("start_time").alias("t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_v"), "run_id",
        F.lit(None).cast("struct<version:bigint,rollback_version:bigint>").alias("_fact"))
    # Assignments at the same instant as a run count (set_at <= start_time); among
    # equal instants the larger version comes last and wins.
    timeline = facts.unionByName(probes).withColumn("_k", F.lit(1))
    carried = carry_forward(timeline, ["_k"], ["t", "_kind", "_v"], "_fact", "_cur", bucket=F.date_trunc(bucket, "t"))
    return carried.where(F.col("_kind") == 1).select(
        "run_id", F.col("t").alias("start_time"), F.col("_cur.version").alias("version"),
        F.col("_cur.rollback_version").alias("rollback_version")).orderBy("run_id")


def current_version(alias_log: DataFrame, model_name: str, alias: str) -> DataFrame:
    """The version of the latest assignment of an alias (ties to the larger version)."""
    log = alias_log.where((F.col("model_name") == model_name) & (F.col("alias") == alias))
    return log.agg(F.max_by("version", F.struct("set_at", "version")).alias("version"))


def parameter_effects(reports: DataFrame) -> DataFrame:
    """Per study and field of ``params``: Spearman correlation of value and score over the trials, and the best trial's value.

    A trial counts once, by its first report.  The correlation is null for fewer
    than two trials and when all values or all scores are equal.
    """
    names = reports.schema["params"].dataType.names
    first = reports.groupBy("trial_id").agg(F.min_by(F.struct("study_id", "score", "params"), "attempt").alias("r"))
    values = first.select("trial_id", "r.study_id", F.col("r.score").cast("double").alias("score"), *[
        F.col(f"r.params.{c}").cast("double").alias(c) for c in names])
    long = values.unpivot(["trial_id", "study_id", "score"], names, "parameter", "value")
    usable = long.where(F.col("score").isNotNull() & F.col("value").isNotNull())
    groups = ["study_id", "parameter"]
    ranked = mean_ranks(mean_ranks(usable, groups, "value", "_value_rank"), groups, "score", "_score_rank")
    varied = (F.min("value") < F.max("value")) & (F.min("score") < F.max("score"))
    effects = ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("trials"), F.when(varied, F.corr("_value_rank", "_score_rank")).alias("rank_correlation"),
        F.max_by("value", F.struct("score", -F.col("trial_id"))).alias("best_value"))
    return long.select(*groups).distinct().join(effects, groups, "left").select(
        *groups, F.coalesce("trials", F.lit(0)).cast("bigint").alias("trials"), "rank_correlation", "best_value")
