from collections import Counter

from keelson.operators import text
from keelson.sources.corpus import documents_from_lines
from keelson.sources.tables import read_table


def test_word_counts_equal_a_direct_count(spark, sf):
    lines = read_table(spark, sf, "seed_docs")
    docs = documents_from_lines(lines, "text")
    got = {r["word"]: r["count"] for r in text.word_counts(docs).collect()}
    expected = Counter()
    for r in lines.select("text").collect():
        expected.update(r["text"].split())
    assert got == dict(expected)


def test_tokens_split_on_unicode_white_space(spark):
    # made-up lines for the test: no-break and em spaces, tabs, a blank line
    rows = [("the cat sat",), ("  \t ",), ("The, the.\tthe",)]
    docs = documents_from_lines(spark.createDataFrame(rows, "text string"), "text")
    assert docs.count() == 2
    got = {r["word"]: r["count"] for r in text.word_counts(docs).collect()}
    assert got == {"the": 2, "cat": 1, "sat": 1, "The,": 1, "the.": 1}


def test_ranks_are_dense_and_tie_broken_by_word(spark):
    docs = documents_from_lines(spark.createDataFrame([("b a c a b",)], "text string"), "text")
    ranked = [(r["word"], r["rank"], r["bucket"]) for r in text.ranked_word_counts(docs).orderBy("rank").collect()]
    assert ranked == [("a", 1, 0), ("b", 2, 0), ("c", 3, 0)]
