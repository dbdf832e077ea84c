"""The pipeline's stages on small tables with repeated, null and empty rows.  All texts are made up."""

from collections import Counter

import pytest

from keelson.llm import jobs

WORDS = [f"w{k}" for k in range(40)]
TEXT = " ".join(WORDS)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def docs(spark, tmp_path):
    rows = [(1, TEXT), (2, TEXT), (3, TEXT + " end"), (4, "another text of its own that nobody repeats"), (5, None), (6, ""), (6, "a second text under one id"),
            (None, "no id here"), (None, TEXT), (7, "twice the same row"), (7, "twice the same row")]
    df = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    df.write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


def _rows(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_near_duplicates_lose_no_text(spark, docs):
    kept = jobs.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert _rows(docs) - _rows(kept) == Counter({(2, TEXT): 1, (3, TEXT + " end"): 1})


def test_mixing_repeats_rows_and_multiplies_none(spark, docs):
    before, after = _rows(docs), _rows(jobs.mixed_sources(spark, docs, ""))
    assert set(after) <= set(before) and all(n <= 3 * before[row] for row, n in after.items())
    assert after[6, ""] == after[6, "a second text under one id"] > 0 and after[7, "twice the same row"] % 2 == 0
    assert any(doc_id is None for doc_id, _ in after)
