"""Words and word shingles of whole texts, computed per Arrow batch.

A word is a maximal run of characters other than the six ASCII blanks
(space, tab, line feed, vertical tab, form feed, carriage return).  Every
helper takes an Arrow string column and works on flat arrays for all rows of
the batch at once, so no Python code runs per word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One word, as a pattern for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Work on about this many bytes of text at a time; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that one slice holds about ``size`` bytes of text, and at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.concatenate(([True], chunk[1:] != chunk[:-1])))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets into, and the bytes of, all texts of a string column; null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word offsets per row, and the first byte and end of every word."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return np.searchsorted(starts, offsets), starts, ends


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and one unsigned 64-bit hash per word; ``lower`` folds A-Z only.

    The hash is a polynomial in the word's bytes, read off one running sum over
    the batch, then scrambled.
    """
    offsets, data = text_bytes(texts)
    if not len(data):
        return np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    codes = mix((codes + np.uint64(1)) * np.uint64(_BASE))
    rows, starts, ends = word_spans(offsets, data)
    value = codes[data]
    value *= _powers(_BASE, len(data))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value, out=running[1:])
    hashes = (running[ends] - running[starts]) * _powers(_INVERSE, len(data))[starts]
    return rows, mix(hashes)


def shingles(offsets: np.ndarray, words: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and hashes of every run of ``width`` words.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle: a row of n words has ``max(1, n - width + 1)`` shingles.
    """
    counts = np.diff(offsets)
    total = np.where(counts == 0, 0, np.maximum(1, counts - width + 1))
    out = np.concatenate(([0], np.cumsum(total)))
    if not len(words):
        return out, np.zeros(0, np.uint64)
    # Words past the end of the array count as zeros; windows that leave their row are put right below.
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    value = np.zeros(len(words), np.uint64)
    for k in range(width):
        value *= np.uint64(_BASE)
        value += padded[k:k + len(words)]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for row in short:
        own = 0
        for word in words[offsets[row]:offsets[row + 1]].tolist():
            own = (own * _BASE + word) % (1 << 64)
        value[offsets[row]] = own
    keep = np.ones(len(words), bool)
    for k in range(1, width):  # the last width - 1 words of a row begin no shingle, but its first word always does
        last = offsets[1:] - k
        keep[last[last > offsets[:-1]]] = False
    return out, mix(value[keep])


def distinct_per_row(offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and drop repeats; returns the new offsets and values."""
    parts = [np.unique(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(([0], np.cumsum(sizes))), np.concatenate([*parts, values[:0]])


def list_column(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """An Arrow list column over flat values; unsigned hashes are stored as signed integers."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
