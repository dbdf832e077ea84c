"""Intermediate tables in the cluster's shared folder.

Writing an intermediate result once cuts its lineage: later steps read the
files, and a lost executor costs only the tasks that it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keelson.session import shared_dir


# Rows of text that Spark hands to a Python worker at a time.  Whole documents are long: at Spark's usual 10,000
# rows, every running task would hold tens of megabytes of them several times over.
TEXTS_PER_BATCH = "1000"


def for_texts(spark: SparkSession) -> SparkSession:
    """The session, set to hand texts to Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark


# Spark removes a query's shuffle files at its end with this; otherwise they take room until the driver's next garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stage:
    """A new folder, under the shared folder, for the tables of one run of an operator."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = for_texts(spark)
        self.root = f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        before = self.spark.conf.get(_FREE_SHUFFLES)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.parquet(self.path(name))
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def remove(self, name: str) -> None:
        """Free the room of a table that this run wrote and reads no more."""
        if name in self.written:
            self.written.remove(name)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
