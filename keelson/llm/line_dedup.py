"""Near-duplicate lines by MinHash.

A line is described by its character shingles: every run of 5 characters, at
every position, folded to lower case; a shorter line is one shingle.  Blanks around
the line do not count.  Their hashes are dealt into 64 bins, and the smallest hash
of every bin is the line's signature; an empty bin takes the value of another, in an
order that is fixed for the bin.  Sixteen bands of four bring similar lines together with
high recall (a pair right at the threshold of 75% is missed in 1 case of 400).  Lines that
share a band are compared by the exact Jaccard similarity of their shingles, and links are
gathered into components by a distributed union-find.  The first line of every
component, by document and line number, stays.

Shingles are taken in Arrow batches: there is one for every character of the corpus, and
SQL functions take about a microsecond for each.  Every line is described once, by its number
of shingles, its bands and a bitmap of its shingles; texts are read again only for lines that
these leave in question.

Equal lines are one node from the start.  In a band, every line is compared with
the band's hub: the line that meets most others in all its bands, which for a group
of near copies is the text that they vary.  Lines that are not similar to the hub
are then compared with the others of their band, except those that a common hub
connects them with already.  Lines whose bitmaps of shingles differ too much are not compared.
A bit belongs to the smallest hash of its bin, so two bitmaps never differ in more bits
than the lines differ in shingles.  Of long lines, a similar pair differs in an eighth of the
bits at most, on average; it is left out at 7.5 standard deviations above that, a chance
below one in a billion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.staging import Stage
from keelson.llm.word_ids import ragged
from keelson.llm.words import WORD_PATTERN, mix, text_chunks

SHINGLE = 5
BINS = 64
BAND = 4
BITMAP = 8  # longs in a bitmap
# A hash has 48 bits, so that one sort by line and hash takes a single integer; the first six choose the bin.
_HASH_BITS = np.uint64(48)
_BIN_BITS = np.uint64(42)
_BASE = 0x9E3779B97F4A7C15
_LINES = 1 << 16
# Lines are described in groups whose arrays fit a processor's cache.
_GROUP = 1000
# Bands are shuffled in this many parts, as packed arrays: there are 16 for every line.
_PARTS_BITS = 12
# A size is rounded down to a tenth of its natural logarithm.
_SIZE_STEPS = 10
_ENTRY = np.dtype([("band", "<u4"), ("size", "u1"), ("node", "<i8")])
_BITS = [f"bits{k}" for k in range(BITMAP)]
_EMPTY = np.uint64((1 << 64) - 1)
# In which order an empty bin asks the others.
_DONORS = np.array([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The line number and hash of every distinct shingle, in this order, of at most 65,536 lines."""
    lines = pc.utf8_lower(pc.utf8_trim(pc.fill_null(lines, ""), " "))
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(sizes)
    padded = np.zeros(len(codes) + SHINGLE - 1, np.uint64)
    padded[:len(codes)] = codes
    padded[:len(codes)] += np.uint64(1)
    # A polynomial in the five characters, by way of those in two and in four.
    two = padded[:-1] * np.uint64(_BASE)
    two += padded[1:]
    value = two[:-2] * np.uint64(_BASE * _BASE % (1 << 64))
    value += two[2:]
    value = value[:len(codes)]
    value *= np.uint64(_BASE)
    value += padded[SHINGLE - 1:]
    whole = np.ones(len(codes), bool)
    for k in range(1, SHINGLE):
        whole[ends[sizes >= SHINGLE] - k] = False
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    for at, size in zip((ends - sizes)[short].tolist(), sizes[short].tolist()):
        own = 0
        for code in padded[at:at + size].tolist():
            own = (own * _BASE + code) % (1 << 64)
        value[at] = own
        whole[at + 1:at + size] = False
    keys = mix(value) >> np.uint64(16)
    keys |= np.repeat(np.arange(len(sizes), dtype=np.uint64) << _HASH_BITS, sizes)
    keys = np.sort(keys[whole])
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return (keys >> _HASH_BITS).astype(np.int64), keys & np.uint64((1 << 48) - 1)


def signatures(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """The bands of ``count`` lines, each with a shingle at least: one row per line, one 64-bit key per band."""
    cell = rows * BINS + (hashes >> _BIN_BITS).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))  # hashes rise within a line
    lowest = np.full(count * BINS, _EMPTY)
    lowest[cell[first]] = hashes[first]
    lowest = lowest.reshape(count, BINS)
    filled = lowest.copy()
    line, own = np.nonzero(filled == _EMPTY)
    for turn in range(BINS):
        if not len(line):
            break
        filled[line, own] = given = lowest[line, _DONORS[own, turn]]
        line, own = line[given == _EMPTY], own[given == _EMPTY]
    keys = np.broadcast_to(np.arange(BINS // BAND, dtype=np.uint64), (count, BINS // BAND)).copy()
    for k in range(BAND):
        keys = mix(keys * np.uint64(_BASE) + filled[:, k::BAND])
    return keys


def bitmaps(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """``BITMAP`` longs per line: one bit of the smallest hash in each of 512 bins."""
    width = 64 * BITMAP  # a power of two
    cell = rows * width + (hashes >> (_HASH_BITS - np.uint64(width.bit_length() - 1))).view(np.int64)
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))  # hashes rise within a line
    bits = np.zeros(count * width, bool)
    bits[cell[first]] = hashes[first] & np.uint64(1)
    return np.packbits(bits.reshape(count, width), axis=1).view(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch], column: str = "line") -> Iterator[pa.RecordBatch]:
    for piece in text_chunks(batches, column):
        for start in range(0, piece.num_rows, _LINES):
            yield piece.slice(start, _LINES)


def _node(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, line_no, node`` for every line with a word; equal lines have the same node.

    The first of equal lines in a batch also has its number of shingles, its bands and its bitmap.
    """
    for piece in text_chunks(batches):
        split = pc.split_pattern(piece.column("text"), "\n")
        rows, lines = pc.list_parent_indices(split), pc.list_flatten(split)
        parents = rows.to_numpy(zero_copy_only=False)
        numbers = np.arange(len(parents)) - np.searchsorted(parents, parents)
        worded = np.flatnonzero(pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(zero_copy_only=False))
        for start in range(0, len(worded), _LINES):
            own = worded[start:start + _LINES]
            texts = pc.utf8_trim(lines.take(pa.array(own)), " ").dictionary_encode()
            code = texts.indices.to_numpy()
            first = np.unique(code, return_index=True)[1]
            parts = []
            for at in range(0, len(first), _GROUP):
                group = texts.dictionary.slice(at, _GROUP)
                found = line_shingles(group)
                parts.append((np.bincount(found[0], minlength=len(group)), signatures(*found, len(group)), bitmaps(*found, len(group))))
            n, bands, bits = map(np.concatenate, zip(*parts))
            at = np.zeros(len(own), np.int64)
            at[first] = np.arange(len(first))
            rest = np.ones(len(own), bool)
            rest[first] = False
            at = pa.array(at, mask=rest)
            nodes = np.array([_node(line) for line in texts.dictionary.to_pylist()], np.int64)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * bands.shape[1]), len(bands), [None, pa.py_buffer(np.ascontiguousarray(bands))])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(rows.take(pa.array(own))), pa.array(numbers[own].astype(np.int32)), pa.array(nodes[code]),
                 pa.array(n).take(at), packed.cast(pa.binary()).take(at), *[pa.array(np.ascontiguousarray(bits[:, k])).take(at) for k in range(BITMAP)]],
                ["id", "line_no", "node", "n", "bands", *_BITS])


def _packed_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, entries``: the bands of many lines, dealt into parts by their highest bits."""
    def packed(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        bands = np.frombuffer(b"".join(x for batch in group for x in batch.column("bands").to_pylist()), np.uint64)
        per_line = BINS // BAND
        part = (bands >> np.uint64(64 - _PARTS_BITS)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        entries = np.empty(len(bands), _ENTRY)
        entries["band"] = (bands[order] >> np.uint64(32 - _PARTS_BITS)).astype(np.uint32)
        size = np.concatenate([batch.column("n").to_numpy() for batch in group])
        entries["size"] = (_SIZE_STEPS * np.log(size)).astype(np.uint8)[order // per_line]
        entries["node"] = np.concatenate([batch.column("node").to_numpy() for batch in group])[order // per_line]
        starts = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=1 << _PARTS_BITS))))
        used = np.flatnonzero(np.diff(starts))
        whole, width = entries.tobytes(), _ENTRY.itemsize
        return pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array([whole[a * width:b * width] for a, b in zip(starts[used].tolist(), starts[used + 1].tolist())], pa.binary())],
            ["part", "entries"])

    group, count = [], 0
    for batch in batches:
        if batch.num_rows:
            group.append(batch)
            count += batch.num_rows
        if count >= _LINES:
            yield packed(group)
            group, count = [], 0
    if group:
        yield packed(group)


def _sorted_bands(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """``band, node`` sorted by both, one batch for each part, from rows sorted by part.

    A band is split where its lines, by size, leave a gap that no similar pair can bridge.
    """
    def opened(part: int, packed: list[bytes]) -> pa.RecordBatch:
        entries = np.frombuffer(b"".join(packed), _ENTRY)
        key = (entries["band"].astype(np.uint64) << np.uint64(8)) | entries["size"]
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate(([True], key[1:] - key[:-1] > np.uint64(int(_SIZE_STEPS * np.log(100 / percent)) + 1)))
        new[1:] |= key[1:] >> np.uint64(8) != key[:-1] >> np.uint64(8)
        shared = ~(new & np.concatenate((new[1:], [True])))
        band, node = np.cumsum(new)[shared], entries["node"][order[shared]]
        order = np.lexsort((node, band))
        # Parts have bands of their own.
        return pa.RecordBatch.from_arrays([pa.array(band[order] + (part << 48)), pa.array(node[order])], ["band", "node"])

    last, packed = None, []
    for batch in batches:
        for part, entries in zip(batch.column("part").to_pylist(), batch.column("entries").to_pylist()):
            if part != last and packed:
                yield opened(last, packed)
                packed = []
            last = part
            packed.append(entries)
    if packed:
        yield opened(last, packed)


def _shared_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands with two lines or more, from rows sorted by band and line; bands with the same lines become one.

    The first and the last band of a batch can go on in its neighbours, so they stay as they are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        band, node = (batch.column(k).to_numpy() for k in range(2))
        once = np.concatenate(([True], (band[1:] != band[:-1]) | (node[1:] != node[:-1])))
        band, node = band[once], node[once]
        starts = np.flatnonzero(np.concatenate(([True], band[1:] != band[:-1])))
        sizes = np.diff([*starts, len(band)])
        names = np.bitwise_xor.reduceat(mix(node.view(np.uint64)), starts).view(np.int64)
        names[[0, -1]] = band[[0, -1]]
        keep = sizes > 1
        keep[[0, -1]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(names[keep], sizes[keep])), pa.array(node[np.repeat(keep, sizes)])], ["band", "node"])


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, line`` for the lines that are ``wanted`` of every text."""
    for piece in text_chunks(batches):
        nodes, lines = [], []
        for text, wanted in zip(piece.column("text").to_pylist(), piece.column("wanted").to_pylist()):
            own = (text or "").split("\n")
            for w in wanted:
                line = own[w["line_no"]].strip(" ") if w["line_no"] < len(own) else ""
                if _node(line) == w["node"]:  # rows with equal ids can have different texts
                    nodes.append(w["node"])
                    lines.append(line)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(lines, pa.string())], ["node", "line"])


def _similar_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, "l_a"):
            # A line can be in many pairs, and its shingles are taken once.
            texts = pa.chunked_array([piece.column("l_a"), piece.column("l_b")]).combine_chunks().dictionary_encode()
            found = [line_shingles(texts.dictionary.slice(at, _GROUP)) for at in range(0, len(texts.dictionary), _GROUP)]
            hashes = np.concatenate([own for _, own in found])
            sizes = np.concatenate([np.bincount(rows, minlength=min(_GROUP, len(texts.dictionary) - at * _GROUP)) for at, (rows, _) in enumerate(found)])
            code = texts.indices.to_numpy()
            pair = np.tile(np.arange(piece.num_rows, dtype=np.uint64), 2)
            both = hashes[ragged((np.cumsum(sizes) - sizes)[code], sizes[code])]
            both |= np.repeat(pair << _HASH_BITS, sizes[code])
            both.sort()
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> _HASH_BITS).astype(np.int64), minlength=piece.num_rows)
            total = sizes[code].reshape(2, -1).sum(axis=0)
            yield piece.select(["a", "b"]).filter(pa.array(100 * common >= percent * (total - common)))
    return run


def _line_texts(texts: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node, line`` for all lines in ``pairs``."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    wanted = members.groupBy(F.col("first.id").alias("own")).agg(F.collect_list(F.struct(F.col("first.line_no").alias("line_no"), "node")).alias("wanted"))
    return texts.join(wanted, F.col("id").eqNullSafe(F.col("own"))).select("text", "wanted").mapInArrow(
        _text_batches, "node bigint, line string").dropDuplicates(["node"])


def _close(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and bitmaps of two lines leave room for enough common shingles."""
    differing = sum(F.bit_count(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))) for name in _BITS)
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    odds = (100 - percent) / 200
    most = int(64 * BITMAP * odds + 7.5 * (64 * BITMAP * odds * (1 - odds)) ** 0.5) + 1
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (differing * (100 + percent) <= (n + m) * (100 - percent)) & (differing <= most)


def _similar(stage: Stage, name: str, texts: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose shingles are similar enough; the lines travel, as their shingles take eight times the room."""
    pairs = stage.write(pairs, f"{name}-pairs")
    lines = stage.write(_line_texts(texts, nodes, pairs), f"{name}-texts")
    side = lambda x: lines.select(F.col("node").alias(x), F.col("line").alias(f"l_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "l_a", "l_b").mapInArrow(_similar_batches(percent), "a bigint, b bigint")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Lines that repeat an earlier line exactly or nearly, with the line that stays.

    Returns ``id_col, line_no`` (from 0), ``kept_id, kept_line_no``: one row per line to
    drop.  Lines without words are never dropped; null texts have no lines.  Rows
    with equal ids count as one document: their equal lines are all kept if
    one is.  Remove the lines with :func:`drop_lines`.
    """
    stage = Stage(docs.sparkSession, "line-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = stage.write(texts.mapInArrow(
        _line_batches, f"id {kind}, line_no int, node bigint, n bigint, bands binary, " + ", ".join(f"{name} bigint" for name in _BITS)), "described")
    lines = stage.write(described.select("id", "line_no", "node"), "lines")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "line_no")).alias("first")
    nodes = stage.write(lines.groupBy("node").agg(first), "nodes")

    packed = described.where("bands is not null").select("node", "n", "bands").mapInArrow(_packed_bands, "part int, entries binary")
    shared = stage.write(packed.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: _shared_batches(_sorted_bands(batches, percent)), "band bigint, node bigint").distinct(), "shared")
    sizes = shared.groupBy("band").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    grouped = stage.write(shared.join(sizes, "band"), "groups")
    stage.remove("shared")
    weights = grouped.groupBy("node").agg(F.sum("met").alias("weight"))
    hubs = grouped.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("h"))
    met = stage.write(grouped.join(hubs, "band").select(
        "band", "node", "met", F.col("h.node").alias("hub"), F.col("h.weight").alias("weight")), "bands")
    members = grouped.select("node").distinct()
    sets = stage.write(described.where("n is not null").select("node", "n", *_BITS).join(members, "node").dropDuplicates(["node"]), "sets")
    stage.remove("described")

    with_hub = met.where("node != hub").select("hub", "node").distinct()
    near = with_hub.join(sets.alias("x"), F.col("hub") == F.col("x.node")).join(
        sets.alias("y"), with_hub["node"] == F.col("y.node")).where(_close("x", "y", percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    links = stage.write(_similar(stage, "hub", texts, nodes, near, percent), "links")
    # Of all hubs that a line is linked with, the heaviest; lines that have it in common are connected.
    heaviest = met.select("hub", "weight").distinct().join(links.select(F.col("a").alias("hub"), F.col("b").alias("node")), "hub").groupBy(
        "node").agg(F.max(F.struct("weight", "hub")).getField("hub").alias("centre"))
    size = sets.join(heaviest, "node", "left").withColumn("centre", F.coalesce("centre", "node"))
    # Members of a band that are not linked with its hub can still be similar to another member.
    linked = links.select(F.col("a").alias("hub"), F.col("b").alias("node"), F.lit(True).alias("linked"))
    others = met.where("node != hub and met > 2").join(linked, ["hub", "node"], "left").select(
        "band", "node", F.col("linked").isNull().alias("alone")).join(size, "node")
    x, y = others.alias("x"), others.alias("y")
    pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.alone") | F.col("y.alone"))
                   & (F.col("x.centre") != F.col("y.centre")) & _close("x", "y", percent)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    components = connected_components(links.unionByName(_similar(stage, "other", texts, nodes, pairs, percent)), stage)

    labelled = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = labelled.groupBy("component").agg(F.min("first").alias("kept"))
    kept = labelled.join(kept, "component").select("node", "kept")
    return lines.select("id", "line_no", "node").join(kept, "node").where(
        ~(F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("line_no") == F.col("kept.line_no")))).select(
        F.col("id").alias(id_col), "line_no", F.col("kept.id").alias("kept_id"), F.col("kept.line_no").alias("kept_line_no"))


def drop_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the lines that :func:`repeated_lines` lists from the texts of ``docs``."""
    dropped = repeated.groupBy(id_col).agg(F.collect_set("line_no").alias("_dropped"))
    rest = F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(rest, "\n"))
    return docs.join(dropped, id_col, "left").withColumn(text_col, text).select(*docs.columns)
