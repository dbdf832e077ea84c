"""Corpus readers: one document per non-blank line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.tokens import tokens


def documents_from_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep lines holding a non-whitespace character and add their ``tokens`` array."""
    with_tokens = lines.withColumn("tokens", tokens(text_col))
    return with_tokens.where(F.size("tokens") > 0)


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as documents (``value`` column, one per non-blank line)."""
    return documents_from_lines(spark.read.text(path), "value")


def require_documents(docs: DataFrame) -> DataFrame:
    """Fail when a corpus has no document at all."""
    if not docs.limit(1).collect():
        raise ValueError("the corpus holds no document")
    return docs
