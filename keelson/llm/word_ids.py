"""Ids of whole texts, by encoding each distinct piece of them once.

A tokenizer splits a text into words, marks and blanks before it joins characters.  So
every batch of texts is cut at some of these places, each distinct piece is encoded
once, and the ids of the texts are gathered from those of the pieces.  New pieces are
encoded in groups, as every call of the tokenizer has a price of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from keelson.llm.words import text_bytes

_TOGETHER = 50

# Per byte: 0 for a blank, 1 for a letter, 2 for punctuation, 3 for what is only cut at blanks.
_KIND = np.full(256, 3, np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2
# The last byte but one of every blank beyond ASCII, and of some other characters.
_BEFORE_LAST = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81, 0xA0])
_ONE_WORD = re.compile(r" ?\S+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every run, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class PieceEncoder:
    """Encode texts piece by piece; ids are unsigned integers of ``kind``.

    A kind of tokenizer says where texts can be cut, and how ids of a group of pieces are told apart.
    """

    # A worker remembers the ids of this many pieces, and of as many older ones that it still meets.
    remembered = 150_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.special = [self._folded(np.frombuffer(t.content.encode(), np.uint8)).tobytes()
                        for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """Bytes of text, with those made equal that the tokenizer does not tell apart."""
        return data

    def _cut(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every byte, whether a piece begins there and whether it belongs to a piece."""
        raise NotImplementedError

    def _encode_new(self, pieces: list[str]) -> Iterable[bytes]:
        """Ids of each piece."""
        raise NotImplementedError

    def _packed(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        packed, width = ids.tobytes(), self.kind.itemsize
        return (packed[a:b] for a, b in zip((starts * width).tolist(), (ends * width).tolist()))

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        missing = [p for p in pieces if p not in self.known]
        met = [p for p in missing if p in self.older]
        if met:
            self.known.update(zip(met, map(self.older.__getitem__, met)))
            missing = [p for p in missing if p not in self.known]
        # Single words and others apart, so that few groups hold both.
        missing.sort(key=str.isalpha)
        self.known.update(zip(missing, self._encode_new(missing)))
        return list(map(self.known.__getitem__, pieces))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of every text into the ids of all texts, and those ids; a null text has none."""
        offsets, data = text_bytes(texts)
        data = self._folded(data)
        whole = data.tobytes()
        if any(token in whole for token in self.special):  # these hold letters and punctuation
            ids = self._plain([t or "" for t in texts.to_pylist()])
            return np.concatenate(([0], np.cumsum([len(i) for i in ids], dtype=np.int64))), np.concatenate(ids)
        begins, inside = self._cut(offsets, data)
        if not begins.any():
            return np.zeros(len(offsets), np.int64), np.zeros(0, self.kind)
        places = np.concatenate((np.flatnonzero(begins[inside]), [np.count_nonzero(inside)]))
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data[inside])).dictionary_encode()
        parts = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.kind.itemsize
        codes = pieces.indices.to_numpy()
        counts = sizes[codes]
        ids = np.frombuffer(b"".join(parts), self.kind)[ragged((np.cumsum(sizes) - sizes)[codes], counts)]
        rows = np.concatenate(([0], np.cumsum(begins)))[offsets]
        return np.concatenate(([0], np.cumsum(counts)))[rows], ids

    def encode_batch(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, pa.Array]:
        """Offsets of every text into the ids of all texts, ``end_id`` after each, and the packed ids of each."""
        offsets, ids = self.encode_texts(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        packed = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(offsets * self.kind.itemsize), pa.py_buffer(ids)])
        return offsets, packed.cast(pa.binary())


def _begins(offsets: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Where texts begin, and where ASCII letters meet ASCII punctuation."""
    begins = np.zeros(len(kind) + 1, bool)
    begins[offsets] = True
    begins = begins[:-1]
    begins[1:] |= (kind[:-1] + kind[1:] == 3) & (kind[1:] != 3) & (kind[:-1] != 3)
    return begins


class WordEncoder(PieceEncoder):
    """For a tokenizer that lower-cases, never joins characters across white space and marks the end of a word.

    Such a tokenizer gives a text the ids of its words, one after the other, and keeps ASCII letters apart from ASCII
    punctuation.  Texts are cut there and at ASCII blanks.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])

    def _folded(self, data: np.ndarray) -> np.ndarray:
        return _LOWER[data]

    def _cut(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _KIND[data]
        begins = _begins(offsets, kind)
        begins[1:] |= kind[:-1] == 0
        return begins & (kind > 0), kind > 0

    def _encode_new(self, pieces: list[str]) -> Iterator[bytes]:
        """Pieces are encoded in groups, and one by one where a piece turns out to be several words."""
        groups = [pieces[at:at + _TOGETHER] for at in range(0, len(pieces), _TOGETHER)]
        for group, ids in zip(groups, self._plain([" ".join(group) for group in groups])):
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                yield from self._packed(ids, np.concatenate(([0], ends[:-1])), ends)
            else:
                yield from (x.tobytes() for x in self._plain(group))


class ByteEncoder(PieceEncoder):
    """For a byte-level tokenizer, which splits a text into words, numbers, marks and runs of blanks.

    Texts are cut where ASCII letters meet ASCII punctuation, and before runs of ASCII blanks: how a run is split depends
    on all of its blanks and on what follows.
    """

    remembered = 400_000

    def __init__(self, path: str):
        super().__init__(path)
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _cut(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _KIND[data]
        begins = _begins(offsets, kind)
        blank = np.flatnonzero((kind[1:] == 0) & (kind[:-1] != 0)) + 1
        # A run can begin with a blank beyond ASCII; all of these end in such bytes.
        last, other = data[blank - 1], data[np.maximum(blank - 2, 0)]
        begins[blank[~((last < 32) | (last >= 128) & _BEFORE_LAST[other])]] = True
        return begins, np.ones(len(data), bool)

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        """Pieces with no blank but a space before them are encoded in groups, a line for each."""
        single = [p for p in pieces if _ONE_WORD.fullmatch(p)]
        groups = [single[at:at + _TOGETHER] for at in range(0, len(single), _TOGETHER)]
        found: dict[str, bytes] = {}
        for group, ids in zip(groups, self._plain(["\n".join(group) for group in groups])):
            ends = np.append(np.flatnonzero(ids == self.line_end[0]), len(ids))
            if len(self.line_end) == 1 and len(ends) == len(group):
                found.update(zip(group, self._packed(ids, np.concatenate(([0], ends[:-1] + 1)), ends)))
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, (x.tobytes() for x in self._plain(rest))))
        return [found[p] for p in pieces]


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)
