"""The operators of this sub-package, applied to the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.contamination import contaminated_documents
from keelson.llm.html_text import extract_text
from keelson.llm.line_dedup import repeated_lines
from keelson.llm.mixing import mix_sources
from keelson.llm.ngram_join import similar_documents
from keelson.llm.packing import pack_documents
from keelson.llm.passages import repeated_passages
from keelson.llm.quality_model import describe_texts, fit_statistics, score_statistics
from keelson.llm.quality_rules import filter_by_group
from keelson.llm.staging import Stage, for_texts
from keelson.llm.token_files import default_tokenizer, read_token_files, write_token_files
from keelson.llm.toxicity import SeverityModel, fit_severity, score_severity
from keelson.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return for_texts(spark).read.parquet(table_path(tables_dir, "documents"))


def ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents: 75% or more of their word 5-grams in common."""
    return similar_documents(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix by source weights 5, 2, 1 takes each document."""
    return mix_sources(documents(spark, tables_dir))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def severity_model(spark: SparkSession, tables_dir: str) -> SeverityModel:
    """The model of toxic severity, fitted on the labelled documents; label 1 is grade 1."""
    graded = documents(spark, tables_dir).select("doc_id", "text").join(
        labels(spark, tables_dir).select("doc_id", F.col("toxic").alias("grade")), "doc_id")
    return fit_severity(graded)


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language per document; from 0.5 a document counts as toxic."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = score_severity(docs, severity_model(spark, tables_dir))
    return scored.select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter.

    Texts are described once; the labels are joined with their few statistics.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, tables_dir).select("doc_id", "text")
    described = Stage(spark, "quality").write(describe_texts(docs), "statistics")
    known = labels(spark, tables_dir).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_statistics(described, fit_statistics(described.join(known, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold per document."""
    return written_tokens(documents(spark, tables_dir))


def written_tokens(docs: DataFrame) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from newly written token files."""
    path = Stage(docs.sparkSession, "tokens").path("corpus")
    write_token_files(docs, path, default_tokenizer())
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 2,048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether the rules of its language and source keep it."""
    return filter_by_group(documents(spark, tables_dir))


def repeated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the corpus that repeat an earlier line exactly or nearly."""
    return repeated_lines(documents(spark, tables_dir))


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, copied or paraphrased."""
    return contaminated_documents(documents(spark, tables_dir), benchmark(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")))


# Stages of the corpus pipeline: each takes the documents that the one before kept.


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose expected severity is 0.5 or more."""
    return score_severity(docs, severity_model(spark, tables_dir), out="_severity").where("_severity < 0.5").drop("_severity")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates.

    Rows without an id, or that share one, all stay: the id does not tell which of them to drop.
    """
    repeats = similar_documents(docs).where("component_id < doc_id").select("doc_id")
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    repeats = repeats.join(shared, "doc_id", "left_anti")
    return docs.join(repeats, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, and all rows that share their id; rows without an id stay."""
    leaks = contaminated_documents(docs, benchmark(spark, tables_dir)).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat every document as often as the mix takes it; rows that share an id, or have none, are repeated alike."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies")).where("mixed_copies > 0")
    joined = docs.alias("d").join(copies.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.mixed_id")))
    return joined.select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("m.mixed_copies").cast("int"))).alias("mixed_turn")).select(*docs.columns)


def corpus_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and list what they hold."""
    return written_tokens(docs)


def corpus_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(documents(spark, tables_dir))
