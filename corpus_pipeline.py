"""From raw documents to token files: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of
``docs``.  ``run`` writes every stage's result as Parquet in the shared folder
and hands the files to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import jobs
from keelson.llm.staging import Stage

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near-duplicates", jobs.one_of_each_group),
    ("benchmark", jobs.without_benchmark),
    ("mixing", jobs.mixed_sources),
    ("tokens", jobs.corpus_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = jobs.documents(spark, tables_dir)
    stage = Stage(spark, "corpus-pipeline")
    for name, step in STAGES:
        docs = stage.write(step(spark, docs, tables_dir), name)
    return docs
