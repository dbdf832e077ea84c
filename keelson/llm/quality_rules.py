"""Quality rules whose cut-offs follow the data: one set per language and source.

Each document gets exact counts (characters in words, symbols, repeated lines
and phrases).  Every group of language and source sums up its own documents in
quantile sketches, which merge: a group with few documents borrows the merged
sketch of its language, and a language with few that of the whole table.  A
document is dropped if a measure lies far outside the middle of its group.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import Stage
from keelson.llm.words import WORD_PATTERN

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Measures with the least distance from the group's median that counts as far, in the measure's own unit:
# a group whose documents are nearly alike must not reject small differences.
MEASURES = {"symbol_share": 0.1, "repeat_share": 0.4, "line_share": 0.34, "word_length": 3.0}


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def _repeated_words(hashes: Column) -> Column:
    """Number of words covered by three-word windows that occur twice or more in the text."""
    size = F.size(hashes)
    rest = lambda k: F.slice(hashes, F.lit(k), size)
    pairs = F.zip_with(hashes, rest(2), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(F.zip_with(pairs, rest(3), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(size - 2, F.lit(0)))
    placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    # Neighbours in sorted order with the same window: the places of both belong to a repeated window.
    twice = F.zip_with(placed, F.slice(placed, F.lit(2), size),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2)))
    covered = F.size(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered).cast("bigint")


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Exact counts per document; a null text has none.

    ``id_col, lang, source, n_words, word_chars, n_symbols, n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))
    lines = F.filter(F.split("text", "\n"), lambda x: _without(x, BLANKS) != "")
    base = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), text.alias("text"))
    base = base.select("id", "lang", "source",
                       F.length(_without(F.col("text"), BLANKS)).cast("bigint").alias("word_chars"),
                       (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("bigint").alias("n_symbols"),
                       F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
                       F.transform(words, lambda x: F.xxhash64(x)).alias("hashes"))
    return base.select(F.col("id").alias(id_col), "lang", "source", F.size("hashes").cast("bigint").alias("n_words"),
                       "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                       _repeated_words(F.col("hashes")).alias("n_repeat_words"))


def _middles(sketches: DataFrame, least: int) -> DataFrame:
    """Median and upper and lower tenth of every measure, from groups with at least ``least`` documents."""
    columns = [F.kll_sketch_get_quantile_double(m, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias(m) for m in MEASURES]
    keys = [c for c in ("lang", "source") if c in sketches.columns]
    return sketches.where(F.col("n") >= least).select(*keys, F.struct(*columns).alias("middle"))


def filter_by_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source", min_words: int = 50, reach: float = 3.0, least: int = 200) -> DataFrame:
    """Counts and verdict per document: ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of the words
    in repeated phrases.  Of the others, a document is kept unless a measure lies
    further from its group's median than ``reach`` times the distance of the outer
    tenth.  Null languages and sources are groups of their own.
    """
    stage = Stage(docs.sparkSession, "quality-rules")
    n = F.col("n_words")
    per = lambda c, of: F.coalesce(F.try_divide(F.col(c).cast("double"), of), F.lit(0.0))
    counts = document_counts(docs, id_col, text_col, lang_col, source_col)
    rows = stage.write(counts.withColumn("base_failed", (n < min_words) | (F.col("n_repeat_words") * 100 > n * 50)), "counts")
    measured = rows.withColumns({"symbol_share": per("n_symbols", n), "repeat_share": per("n_repeat_words", n),
                                 "line_share": per("n_dup_lines", F.col("n_dup_lines") + n / 20), "word_length": per("word_chars", n)})

    own = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    own = stage.write(own, "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_lang = _middles(own.groupBy("lang").agg(*merged), least).withColumnRenamed("middle", "of_lang")
    overall = _middles(own.agg(*merged), 1).withColumnRenamed("middle", "of_all").withColumn("one", F.lit(1))
    limits = own.select("lang", "source", F.lit(1).alias("one")).alias("g")
    same = lambda a, b, *cols: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols]
    limits = (limits.join(_middles(own, least).alias("o"), same("g", "o", "lang", "source"), "left")
              .join(by_lang.alias("l"), same("g", "l", "lang"), "left").join(overall.alias("a"), "one", "left")
              .select("g.lang", "g.source", F.coalesce("middle", "of_lang", "of_all").alias("middle")))

    def far(measure: str) -> Column:
        low, mid, high = (F.col(f"middle.{measure}")[k] for k in range(3))
        value, slack = F.col(measure), F.lit(MEASURES[measure])
        return (value > mid + F.greatest((high - mid) * reach, slack)) | (value < mid - F.greatest((mid - low) * reach, slack))

    outside = F.lit(False)
    for measure in MEASURES:
        outside = outside | far(measure)
    joined = measured.alias("d").join(limits.alias("t"), same("d", "t", "lang", "source"), "left")
    return joined.select(f"d.{id_col}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"))
