"""Word counts over a corpus of documents (one ``tokens`` array per document).

The map side is ``explode``; partial counts per task are combined before the
shuffle by the hash aggregate, which is the whole map/partial-reduce/merge
pipeline of a hand-built word count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.ordering import global_rank
from keelson.functions.tokens import reducer_bucket


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` over every token of every document (case-sensitive)."""
    return docs.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked_word_counts(docs: DataFrame) -> DataFrame:
    """``word, count, bucket, rank``: rank by count descending, ties by word in code-point order.

    The rank is computed on the distinct words only, by a distributed sort and
    per-partition offsets, so a large vocabulary never lands in one task.
    """
    counts = word_counts(docs).select(
        "word", F.col("count").cast("bigint").alias("count"), reducer_bucket("word").alias("bucket"))
    ranked = global_rank(counts, [F.col("count").desc(), F.col("word").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_words(counts: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def corpus_summary(docs: DataFrame, counts: DataFrame, k: int = 12) -> dict:
    """Documents, tokens, distinct words and top words; checks that bucket totals add up."""
    totals = docs.agg(F.count(F.lit(1)).alias("documents"), F.sum(F.size("tokens")).alias("tokens")).collect()[0]
    per_bucket = counts.groupBy("bucket").agg(F.sum("count").alias("n")).collect()
    distinct = counts.count()
    bucket_total = sum(r["n"] for r in per_bucket)
    if bucket_total != (totals["tokens"] or 0):
        raise AssertionError(f"bucket totals {bucket_total} differ from the token count {totals['tokens']}")
    top = [(r["word"], r["count"]) for r in top_words(counts, k).collect()]
    return {"documents": totals["documents"], "total_tokens": totals["tokens"], "distinct_words": distinct,
            "top_words": top}


def word_buckets(docs: DataFrame, top_k: int = 5) -> DataFrame:
    """Per non-empty reducer bucket: distinct words, tokens and the ``top_k`` most frequent words."""
    counts = word_counts(docs).withColumn("bucket", reducer_bucket("word"))
    ranked = counts.withColumn(
        "_r", F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("count").desc(), F.col("word").asc())))
    out = ranked.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum("count").alias("tokens"),
        F.array_sort(F.collect_list(F.when(F.col("_r") <= top_k, F.struct(F.col("_r"), F.col("word"))))).alias("_top"),
    )
    return out.select(
        F.col("bucket").cast("int"), F.col("distinct_words").cast("bigint"), F.col("tokens").cast("bigint"),
        F.transform("_top", lambda s: s["word"]).alias("top_words"),
    ).orderBy("bucket")


def chunk_token_stats(docs: DataFrame, position_col: str, k: int = 3, top: int = 3) -> DataFrame:
    """Per run of ``k`` consecutive documents: documents, tokens and the ``top`` most frequent words."""
    chunked = docs.withColumn("chunk_id", F.floor(F.col(position_col) / F.lit(k)).cast("bigint"))
    sizes = chunked.groupBy("chunk_id").agg(F.count(F.lit(1)).cast("int").alias("documents"),
                                            F.sum(F.size("tokens")).cast("bigint").alias("tokens"))
    words = chunked.select("chunk_id", F.explode("tokens").alias("word")).groupBy("chunk_id", "word").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("chunk_id").orderBy(F.col("n").desc(), F.col("word").asc())
    best = words.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).groupBy("chunk_id").agg(
        F.array_sort(F.collect_list(F.struct("_r", "word"))).alias("_top"))
    out = sizes.join(best, "chunk_id", "left").select(
        "chunk_id", "documents", "tokens",
        F.coalesce(F.transform("_top", lambda s: s["word"]), F.array().cast("array<string>")).alias("top_words"),
    )
    return out.orderBy("chunk_id")
