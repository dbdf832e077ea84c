"""Packed sequences against the tokenizer applied to each whole text."""

import os
from collections import defaultdict

import numpy as np
import pytest

from keelson.llm.packing import pack_documents, sequence_starts

# Invented texts with contractions, marks, special tokens, blanks of all kinds and letters beyond ASCII.
TEXTS = ["don't, stop's 'til x,'s we're.", "", " \t\n", None, "A,B;c'd  é, İstanbul K 12ab3 <|endoftext|> x", "<|ENDOFTEXT|>,a",
         "a-b_c `x` »,« ,́a", "x\u001cy\u0085z q.", "I'M I'm 'S", "word " * 700, "Word, word. WORD! " * 400, "same", "same"]


def _tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("partitions", [1, 4])
def test_pieces_hold_every_id_once_and_fill_their_sequences(spark, partitions):
    path, tokenizer = _tokenizer()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids bigint").repartition(partitions)
    rows = pack_documents(docs, path, end_id=1, length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in enumerate(TEXTS):
        expected, found = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], []
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (len(found), len(expected))
            found += np.frombuffer(r.ids, "<u4").tolist()
        assert found == expected
    sizes = []
    for number in sorted(by_sequence):
        at = 0
        for r in sorted(by_sequence[number], key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        sizes.append(at)
    full = sizes.count(256)
    assert sizes[:full] == [256] * full and all(n & (n - 1) == 0 for n in sizes)  # no padding anywhere
    assert sorted(by_sequence) == list(range(len(sizes)))


def test_empty_table_and_null_ids(spark):
    path, _ = _tokenizer()
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, path, end_id=1).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id bigint, text string")
    assert [(r.doc_id, r.length) for r in pack_documents(docs, path, end_id=1).collect()] == [(None, 2), (None, 2)]


def test_rest_of_the_stream_is_cut_into_powers_of_two():
    full, starts = sequence_starts(3 * 2048 + 1024 + 5, 2048)
    assert full == 3 and starts.tolist() == [6144, 7168, 7172, 7173]
    assert sequence_starts(0, 2048)[1].tolist() == [0]
