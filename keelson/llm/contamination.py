"""Benchmark items inside a corpus, copied or paraphrased, by latent semantic retrieval.

Texts are read as overlapping passages of 32 words, weighted by TF-IDF over
hashed words.  A randomised singular value decomposition, summed up over the
passages of all documents, gives every word a place in a space of few
dimensions; a passage is the sum of its words there.  Passages that point in
the direction of a benchmark item are candidates, and are then compared with it
word by word: a document holds an item if the longest common subsequence covers
most of the item, or at least 60% of it together with its whole answer (the
item's last words).  Bitmaps of the words around a passage rule out most
candidates before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import Stage
from keelson.llm.words import text_chunks, word_hashes

BLOCK = 16  # a passage is two neighbouring blocks
BUCKETS = 1 << 15
DIMENSIONS = 24
ITEMS_AT_ONCE = 4_096
ANSWER_WORDS = 5
PUNCTUATION = ".,;:!?\"'()"
_STRIPES = 32


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        offsets, hashes = word_hashes(batch.column("text"), lower=True)
        data = (hashes >> np.uint64(32)).astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
            ["id", "words"])


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and all word hashes of a batch of the staged table."""
    parts = batch.column("words").to_pylist()
    return (np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts]))).astype(np.int64),
            np.frombuffer(b"".join(parts), "<u4"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in text_chunks(batches, "words"):
        offsets, words = _flat(batch)
        if len(words):
            yield batch, offsets, words


def _blocks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every block, and whether the next block belongs to the same row."""
    counts = np.diff(offsets)
    per_row = -(-counts // BLOCK)
    ends = np.cumsum(per_row)
    first = np.repeat(offsets[:-1] - (ends - per_row) * BLOCK, per_row) + np.arange(ends[-1]) * BLOCK
    joined = np.ones(len(first), bool)
    joined[ends[per_row > 0] - 1] = False
    return first, joined


def _passages(values: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Sums over every block and the next one of its row."""
    out = values.copy()
    out[:-1][joined[:-1]] += values[1:][joined[:-1]]
    return out


def _bitmaps(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """256 bits per block, one set by every word."""
    bit = np.uint64(1) << ((words >> 8) & 63).astype(np.uint64)
    lane = (words >> 14) & 3
    return np.stack([np.bitwise_or.reduceat(np.where(lane == k, bit, np.uint64(0)), first) for k in range(4)], 1)


def _widen(bits: np.ndarray, joined: np.ndarray, after: int, before: int) -> np.ndarray:
    """Bits of every block together with its neighbours in the same row."""
    for _ in range(after):
        wider = bits.copy()
        wider[:-1][joined[:-1]] |= bits[1:][joined[:-1]]
        bits = wider
    for _ in range(before):
        wider = bits.copy()
        wider[1:][joined[:-1]] |= bits[:-1][joined[:-1]]
        bits = wider
    return bits


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for _, _, words in _slices(batches):
        total += np.bincount(words % BUCKETS, minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def _power_step(idf: np.ndarray, start: np.ndarray):
    """Sum up A'(A start) over the rows of A, the normalised TF-IDF passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, start.shape[1]), np.float32)
        placed, squares = start * idf[:, None], idf ** 2
        for _, offsets, words in _slices(batches):
            first, joined = _blocks(offsets)
            bucket = (words % BUCKETS).astype(np.uint16)
            norm = _passages(np.add.reduceat(squares[bucket], first), joined) + 1e-6
            product = _passages(np.add.reduceat(placed[bucket], first, axis=0), joined) / norm[:, None]
            back = product.copy()  # a block's words are in its own passage and in the one before
            back[1:][joined[:-1]] += product[:-1][joined[:-1]]
            order = np.argsort(bucket, kind="stable")
            block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
            own = bucket[order]
            starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            total[own[starts]] += np.add.reduceat(back[block[order]], starts, axis=0) * idf[own[starts], None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_STRIPES), pa.int32()), pa.array([x.tobytes() for x in np.split(total, _STRIPES)], pa.binary())],
            ["stripe", "part"])
    return run


def _add_up(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial matrices of one stripe."""
    total, stripe = 0.0, None
    for batch in groups:
        for stripe, part in zip(batch.column("stripe").to_pylist(), batch.column("part").to_pylist()):
            total = total + np.frombuffer(part, np.float32)
    yield pa.RecordBatch.from_pydict({"stripe": pa.array([stripe], pa.int32()), "part": [total.astype(np.float32).tobytes()]})


def word_space(words: DataFrame, seed: int = 7) -> np.ndarray:
    """Place of every word bucket in the latent space.

    Word counts and the decomposition cover every passage; what reaches the driver is
    bounded by the number of buckets.
    """
    counts = np.zeros(BUCKETS)
    for bucket, n in words.mapInArrow(_count_words, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    idf = np.log1p(counts.sum() / (2 * BLOCK) / (counts + 1.0)).astype(np.float32)
    start = np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    parts = words.mapInArrow(_power_step(idf, start), "stripe int, part binary").groupBy("stripe").applyInArrow(
        lambda table: pa.Table.from_batches(_add_up(iter(table.to_batches()))), "stripe int, part binary").collect()
    total = np.concatenate([np.frombuffer(p, np.float32) for _, p in sorted(parts)] or [np.zeros(0, np.float32)])
    if not total.any():
        return start * idf[:, None]
    return latent_places(start.astype(np.float64), total.reshape(BUCKETS, DIMENSIONS).astype(np.float64), idf)


def latent_places(start: np.ndarray, product: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Single-pass decomposition of A'A from its product with random vectors.

    With ``product = A'A start``, the factor ``F = product chol(start' product)^-T``
    has the singular vectors and values of A.  Every direction is divided by its
    singular value; otherwise the few that all passages share would hide the rest.
    """
    core = start.T @ product
    core = (core + core.T) / 2
    values, vectors = np.linalg.eigh(core)
    factor = product @ (vectors / np.sqrt(np.maximum(values, values.max() * 1e-9)))
    left, singular, _ = np.linalg.svd(factor, full_matrices=False)
    return (left / np.maximum(singular, singular.max() * 1e-6) * idf[:, None]).astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | (1 << i)
    mask, row = (1 << len(a)) - 1, 0
    for word in b:
        x = row | places.get(word, 0)
        row = x & ~(x - ((row << 1) | 1)) & mask
    return row.bit_count()


def _whole(joined: np.ndarray) -> np.ndarray:
    """Passages that are not just the end of the one before."""
    return np.flatnonzero(joined | np.concatenate(([True], ~joined[:-1])))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-9)


def _search(space: np.ndarray, items: list[tuple[int, np.ndarray]], cosine: float, copied: float, reworded: float):
    """Compare every passage with a block of items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.concatenate(([0], np.cumsum([len(w) for _, w in items]))).astype(np.int64)
        first, joined = _blocks(offsets)
        flat = np.concatenate([w for _, w in items])
        use = _whole(joined)
        queries = _unit(_passages(np.add.reduceat(space[flat % BUCKETS], first, axis=0), joined)[use]).T.copy()
        marks = _widen(_bitmaps(flat, first), joined, 1, 0)[use]
        needed = reworded * np.bitwise_count(marks).sum(axis=1)
        owner = np.searchsorted(offsets, first[use], side="right") - 1
        sets = [frozenset(w.tolist()) for _, w in items]
        for batch, offsets, words in _slices(batches):
            ids, found = batch.column("id").to_pylist(), {}
            first, joined = _blocks(offsets)
            use = _whole(joined)
            near = _unit(_passages(np.add.reduceat(space[words % BUCKETS], first, axis=0), joined)[use]) @ queries
            passages, hits = np.nonzero(near >= cosine)
            around = _widen(_bitmaps(words, first), joined, 2, 1)[use]
            first = first[use]
            row = np.searchsorted(offsets, first, side="right") - 1
            shared = sum(np.bitwise_count(around[passages, k] & marks[hits, k]).astype(np.int16) for k in range(4))
            likely = shared >= needed[hits]
            tested = set()
            for passage, query in zip(passages[likely].tolist(), hits[likely].tolist()):
                item, at = owner[query], int(row[passage])
                if (passage, item) in tested:
                    continue
                tested.add((passage, item))
                own = items[item][1]
                # Room for the whole item before and after the shared words.
                low = max(int(offsets[at]), int(first[passage]) - len(own))
                text = words[low:min(int(offsets[at + 1]), int(first[passage]) + 2 * BLOCK + len(own))]
                text = text.tolist()
                if len(sets[item].intersection(text)) < reworded * len(sets[item]):
                    continue
                share = common_subsequence(own.tolist(), text) / len(own)
                answer = own[-ANSWER_WORDS:].tolist()
                whole_answer = common_subsequence(answer, text) == len(answer)
                if share >= copied or (share >= reworded and whole_answer):
                    found[at, item] = max(found.get((at, item), 0.0), share)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[at] for at, _ in found], batch.schema.field("id").type),
                 pa.array([items[item][0] for _, item in found], pa.int64()), pa.array(list(found.values()), pa.float64())],
                ["id", "item_id", "share"])
    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           cosine: float = 0.5, copied: float = 0.75, reworded: float = 0.6) -> DataFrame:
    """Documents that hold benchmark items (``item_id, text``): ``id_col, item_id, share`` found.

    One row per document and item.  Case and punctuation do not count.  Documents
    and items that are null or have no words match nothing; rows with equal ids
    may each give a row.  Large benchmarks are searched in blocks of items.
    """
    stage = Stage(docs.sparkSession, "contamination")
    plain = lambda c: F.translate(F.coalesce(c, F.lit("")), PUNCTUATION, "")
    texts = docs.select(F.col(id_col).alias("id"), plain(F.col(text_col)).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    words = stage.write(texts.mapInArrow(_words, f"id {kind}, words binary"), "words")
    space = word_space(words)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("id"), plain(F.col("text")).alias("text"))
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).mapInArrow(_words, "id bigint, words binary")
        known = [(i, np.frombuffer(w, "<u4")) for i, w in part.collect() if w]
        if known:
            found.append(words.mapInArrow(_search(space, known, cosine, copied, reworded), f"id {kind}, item_id bigint, share double"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"{id_col} {kind}, item_id bigint, share double")
    result = reduce(DataFrame.unionByName, found).groupBy("id", "item_id").agg(F.max("share").alias("share"))
    return result.withColumnRenamed("id", id_col)
