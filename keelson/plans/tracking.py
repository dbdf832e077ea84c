"""A file-based run store: runs, lineage rows and alias assignments as Parquet tables.

Rows have the layout of the ``runs`` and ``alias_log`` tables, so the same
lookups (latest model, alias as of a time) work on recorded runs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.experiments import current_version
from keelson.session import path_exists, work_dir

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("has_model_artifact", T.BooleanType()),
])

ALIAS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("alias", T.StringType()),
    T.StructField("version", T.LongType()), T.StructField("set_at", T.TimestampNTZType()),
    T.StructField("set_by", T.StringType()),
])

VERSION_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("model_uri", T.StringType()), T.StructField("baseline_rmse", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunStore:
    """Append-only run, lineage, model version and alias tables under one folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or work_dir(spark, "tracking")

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def record_run(self, experiment_id: str, step: str, params: dict | None = None, metrics: dict | None = None,
                   tags: dict | None = None, has_model: bool = False) -> str:
        run_id = uuid.uuid4().hex
        now = _now()
        all_tags = {"pipeline_step": step, **(tags or {})}
        row = (run_id, experiment_id, "FINISHED", now, now, {k: str(v) for k, v in all_tags.items()},
               {k: (None if v is None else float(v)) for k, v in (metrics or {}).items()},
               {k: str(v) for k, v in (params or {}).items()}, has_model)
        self.spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(self._path("runs"))
        return run_id

    def _table(self, name: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name))

    def runs(self) -> DataFrame:
        return self._table("runs", RUNS_SCHEMA)

    def aliases(self) -> DataFrame:
        return self._table("alias_log", ALIAS_SCHEMA)

    def versions(self) -> DataFrame:
        return self._table("versions", VERSION_SCHEMA)

    def register_version(self, model_name: str, model_uri: str, baseline_rmse: float | None, above: int = 0) -> int:
        """Register a model as the next version: one more than all versions here and than ``above``."""
        last = self.versions().where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        version = max(last or 0, above) + 1
        self.spark.createDataFrame([(model_name, version, model_uri, baseline_rmse, _now())],
                                   VERSION_SCHEMA).write.mode("append").parquet(self._path("versions"))
        return version

    def make_champion(self, model_name: str, version: int, replaced: int | None, set_by: str) -> None:
        """Point the champion alias at a version and keep the one that it replaces as rollback."""
        now = _now()
        rows = [(model_name, "champion", version, now, set_by)]
        if replaced is not None:
            rows.append((model_name, "rollback", replaced, now, set_by))
        self.append_aliases(rows)

    def champion(self, model_name: str) -> Row | None:
        """The version row that the champion alias points to; None before the first assignment."""
        version = current_version(self.aliases(), model_name, "champion").first()["version"]
        return self.versions().where((F.col("model_name") == model_name) & (F.col("version") == version)).first()

    def record_lineage(self, run_id: str, lineage: DataFrame) -> None:
        lineage.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(self._path("lineage"))

    def append_aliases(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, ALIAS_SCHEMA).write.mode("append").parquet(self._path("alias_log"))
