"""Token files: ids of a whole corpus in document order, coded by a range asymmetric numeral system.

One static table of symbol frequencies, counted over all documents, serves every
block.  A block holds the ids of consecutive documents, dealt in turn to many
interleaved coders that share one stream of 32-bit words, so coding and decoding
work on whole arrays.  Each block stands alone: it carries a checksum, and at
regular rows the coders' states and the place in the stream, so that a reader
can start in its middle or decode its parts in parallel.

The files are Parquet files whose rows are blocks, with the frequency table
beside them, so Spark's writers, committers and any of its file systems serve.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.staging import Stage
from keelson.llm.word_ids import ByteEncoder
from keelson.llm.words import text_chunks

LANES = 512
BLOCK_IDS = 1 << 18
# Rows of ids between two checkpoints.
CHECKPOINT_ROWS = 256
TABLE_BITS = 20
# Bytes of text encoded at a time: pieces that repeat within them are looked up once.
_TOGETHER = 2 << 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(TABLE_BITS)

_BLOCKS = ("shard int, block int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, stream binary, "
           "states binary, places array<int>, checksum bigint")


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a sum of ``2**TABLE_BITS``, at least 1 for every id that occurs."""
    total, size = int(counts.sum()), 1 << TABLE_BITS
    if not total:
        return counts.astype(np.int64)
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * (size / total))), 0).astype(np.int64)
    while (rest := size - int(scaled.sum())) != 0:  # the most frequent ids take up the difference
        order = np.argsort(-scaled, kind="stable")[:max(1, min(abs(rest), int((scaled > 1).sum())))]
        step = np.maximum(1, scaled[order] * abs(rest) // max(1, int(scaled[order].sum())))
        step = np.minimum(step, np.maximum(0, abs(rest) - np.concatenate(([0], np.cumsum(step)[:-1]))))
        scaled[order] += step if rest > 0 else -np.minimum(step, scaled[order] - 1)
    return scaled


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stream of 32-bit words, coder states at each checkpoint, and the stream's place at each checkpoint."""
    rows = -(-len(ids) // LANES)
    frequency = frequencies.astype(np.uint64)[ids]
    begin = (np.cumsum(frequencies) - frequencies).astype(np.uint64)[ids]
    limit, rest = frequency << np.uint64(63 - TABLE_BITS), np.uint64(1 << TABLE_BITS) - frequency
    state = np.full(LANES, _LOW, np.uint64)
    written, states, places, total = [], [], [], 0
    for row in range(rows - 1, -1, -1):
        own = slice(row * LANES, min((row + 1) * LANES, len(ids)))
        x = state[:own.stop - own.start]
        full = np.flatnonzero(x >= limit[own])
        words = x[full]
        written.append(words.astype(np.uint32))
        total += len(words)
        x[full] = words >> _WORD
        # The quotient moves up by TABLE_BITS and the remainder, from the id's first slot, takes its room.
        x += x // frequency[own] * rest[own]
        x += begin[own]
        if row % CHECKPOINT_ROWS == 0:
            states.append(state.copy())
            places.append(total)
    stream = np.concatenate([*written[::-1], np.zeros(0, np.uint32)])
    return stream, np.array(states[::-1], np.uint64).reshape(-1, LANES), total - np.array(places[::-1], np.int64)


def decode_block(stream: np.ndarray, states: np.ndarray, places: np.ndarray, n_ids: int, frequencies: np.ndarray,
                 symbols: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids between two checkpoints; by default all of the block.

    ``symbols`` maps each slot of the frequency table to its id.
    """
    last = len(states) if last is None else last
    begins = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    frequencies = frequencies.astype(np.uint64)
    rows = range(first * CHECKPOINT_ROWS, min(last * CHECKPOINT_ROWS, -(-n_ids // LANES)))
    if not rows:
        return np.zeros(0, np.int64)
    state, at, out = states[first].copy(), int(places[first]), []
    for row in rows:
        x = state[:min(LANES, n_ids - row * LANES)]
        slot = x & np.uint64((1 << TABLE_BITS) - 1)
        ids = symbols[slot.view(np.int64)]
        out.append(ids)
        x >>= _BITS
        x *= frequencies[ids]
        x += slot - begins[ids]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | stream[at:at + len(empty)]
        at += len(empty)
    return np.concatenate(out).astype(np.int64)


class Encoder(ByteEncoder):
    """Whole texts to ids with a byte-level tokenizer, packed as little-endian integers of the given kind."""

    def __init__(self, path: str, kind: str):
        super().__init__(path)
        self.kind = np.dtype(kind)

    def encode(self, text: str) -> bytes:
        return self.encode_texts(pa.array([text]))[1].tobytes()


@lru_cache(1)
def _encoder(path: str, kind: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(path, kind)


def _tokenize(path: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, kind)
        for batch in text_chunks(batches, size=_TOGETHER):
            offsets, ids = encoder.encode_batch(batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), ids], ["doc_id", "n", "ids"])
    return run


def _count(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            own = np.bincount(ids, minlength=len(total))
            own[:len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])
    return run


def _encode(kind: str, frequencies: np.ndarray):
    def block(number: int, docs: list[tuple]) -> dict:
        ids = np.frombuffer(b"".join(x[2] for x in docs), kind).astype(np.int64)
        stream, states, places = encode_block(ids, frequencies)
        payload = stream.astype("<u4").tobytes()
        return {"shard": TaskContext.get().partitionId(), "block": number, "n_ids": len(ids),
                "doc_ids": [x[0] for x in docs], "lengths": [x[1] for x in docs], "stream": payload,
                "states": states.astype("<u8").tobytes(), "places": places.tolist(), "checksum": zlib.crc32(payload)}

    types = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("stream", pa.binary()),
                       ("states", pa.binary()), ("places", pa.list_(pa.int32())), ("checksum", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size, number = [], 0, itertools.count()
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids"))):
                docs.append(row)
                size += row[1]
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([block(next(number), docs)], types)
                    docs, size = [], 0
        if docs:
            yield pa.RecordBatch.from_pylist([block(next(number), docs)], types)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, to a new folder ``path`` in ascending id order.

    A null text counts as empty, so it leaves only the end id.  Rows with a null
    id come first; rows with equal ids follow each other.  Ids must be integers.
    """
    from tokenizers import Tokenizer

    stage = Stage(docs.sparkSession, "token-files")
    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    ids = stage.write(texts.mapInArrow(_tokenize(tokenizer_file, end_id, kind), "doc_id bigint, n bigint, ids binary"), "ids")
    counts = ids.select("ids").mapInArrow(_count(kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    table = np.zeros(vocabulary, np.int64)
    for symbol, n in counts.collect():  # at most one row per entry of the vocabulary
        table[symbol] = n
    frequencies = scaled_frequencies(table)
    docs.sparkSession.createDataFrame([(frequencies.tolist(),)], "frequencies array<bigint>").write.parquet(f"{path}/table")
    blocks = (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
              .mapInArrow(_encode(kind, frequencies), _BLOCKS))
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def _decode(frequencies: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(len(frequencies)), frequencies)
        for row in (r for batch in batches for r in batch.to_pylist()):
            if zlib.crc32(row["stream"]) != row["checksum"]:
                raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
            ids = decode_block(np.frombuffer(row["stream"], "<u4").astype(np.uint64),
                               np.frombuffer(row["states"], "<u8").reshape(-1, LANES), np.array(row["places"]),
                               row["n_ids"], frequencies, symbols).astype("<u4")
            ends = np.cumsum(row["lengths"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array([row["block"]] * len(ends), pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["lengths"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([ids[b - n:b].tobytes() for b, n in zip(ends.tolist(), row["lengths"])], pa.binary())],
                ["shard", "block", "doc_id", "inside", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids``, one row per document.

    ``start`` is the number of ids before the document in the whole corpus and
    ``ids`` are little-endian unsigned 32-bit integers.  A damaged block raises.
    """
    frequencies = np.array(spark.read.parquet(f"{path}/table").first()[0], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.withColumn("shard_start", before(Window.orderBy("shard"))).drop("n")
    starts = blocks.select("shard", "block", F.col("n_ids").alias("n")).withColumn(
        "block_start", before(Window.partitionBy("shard").orderBy("block"))).drop("n")
    starts = starts.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("first"))
    docs = blocks.mapInArrow(_decode(frequencies), "shard int, block int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(starts) if blocks.count() < 100_000 else starts, ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
