"""Packing a corpus into training sequences: concatenate all documents and cut.

The ids of all documents form one long stream.  A first pass encodes the texts
and counts the ids of every partition; prefix sums over these totals, one row
per partition, tell where each partition begins in the stream.  A second pass
cuts the stream at fixed places and writes a boundary record for every piece of
a document.  No ids are shuffled, and no task needs to know its neighbours.

Every sequence is full but for the rest of the stream, which is cut into
powers of two: lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.staging import Stage
from keelson.llm.word_ids import word_encoder
from keelson.llm.words import text_chunks

SEQUENCE_IDS = 2048
# Bytes of text encoded at a time: words that repeat within them are looked up once.
_TOGETHER = 2 << 20


def _encode(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in text_chunks(batches, size=_TOGETHER):
            offsets, ids = encoder.encode_batch(batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * batch.num_rows, pa.int32()), pa.array(before + offsets[:-1]),
                 pa.array(np.diff(offsets)), ids], ["doc_id", "part", "before", "n", "ids"])
            before += int(offsets[-1])
    return run


def sequence_starts(total: int, length: int) -> tuple[int, np.ndarray]:
    """Number of full sequences in a stream of ``total`` ids, and where each shorter one after them begins.

    The rest of the stream is cut into its powers of two, largest first; the last number is the end of the stream.
    """
    full, rest = divmod(total, length)
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return full, full * length + np.cumsum([0, *powers])


def _cut(total: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full, short = sequence_starts(total, length)
        for batch in batches:
            first, n = (batch.column(c).to_numpy() for c in ("first", "n"))
            out = []
            for row, (begin, count, packed) in enumerate(zip(first.tolist(), n.tolist(), batch.column("ids").to_pylist())):
                ids = np.frombuffer(packed, f"<u{len(packed) // count}").astype("<u4").tobytes()
                at, end = begin, begin + count
                while at < end:
                    if at < full * length:
                        sequence, origin = divmod(at, length)
                        origin, stop = at - origin, at - origin + length
                    else:
                        place = int(np.searchsorted(short, at, "right"))
                        sequence, origin, stop = full + place - 1, int(short[place - 1]), int(short[place])
                    stop = min(stop, end)
                    out.append((row, at - begin, stop - at, sequence, at - origin, ids[(at - begin) * 4:(stop - begin) * 4]))
                    at = stop
            rows, *columns = zip(*out)
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), *(pa.array(c, pa.int64()) for c in columns[:2]), batch.column("n").take(rows),
                 *(pa.array(c, pa.int64()) for c in columns[2:4]), pa.array(columns[4], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = SEQUENCE_IDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Boundary records of a corpus packed into sequences of at most ``length`` ids.

    One row per piece of a document: ``doc_id, start`` (ids of the document
    before the piece), ``length, doc_tokens`` (ids of the whole document),
    ``sequence_id, offset`` (the piece's place in its sequence) and ``ids``
    (little-endian unsigned 32-bit integers).  ``end_id`` ends every document.
    The tokenizer must not join characters across white space.

    An empty or null text leaves only the end id.  Rows with equal or null ids
    are packed like any other.  An empty table gives no pieces.
    """
    stage = Stage(docs.sparkSession, "packing")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    written = stage.write(texts.mapInArrow(
        _encode(tokenizer_file, end_id), f"doc_id {id_type}, part int, before bigint, n bigint, ids binary"), "ids")
    # One row per partition from here to the join.
    parts = written.groupBy("part").agg(F.sum("n").alias("size"))
    parts = parts.withColumn("part_first", F.sum("size").over(Window.orderBy("part")) - F.col("size"))
    total = parts.agg(F.sum("size")).first()[0] or 0
    placed = written.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_first") + F.col("before")).alias("first"), "n", "ids")
    return placed.mapInArrow(_cut(total, length), f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, "
                                                  "sequence_id bigint, offset bigint, ids binary")
