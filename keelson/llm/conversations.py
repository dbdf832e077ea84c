"""Repair of conversation structure: which turns to keep, rename, delete or insert.

A repaired conversation is an optional system turn followed by whole exchanges
of a user and an assistant turn.  Only roles and faults decide the edits, so
texts are left out until the edits are known: a first pass turns every
conversation into a short string of symbols, the grammar of frequent pairs
(see ``turn_grammar``) gives the cheapest edits, and a second pass applies them.

A conversation's turns pass through one task in order, as a stream that is
never held as a whole, because each edit depends on the turn before it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import Stage
from keelson.llm.turn_grammar import DELETE, INSERT, MAX_RULES, REROLE, Grammar

_BLANKS = " \t\n\x0b\x0c\r"
# A new round of rules must cover at least this share of all symbols.
_WORTHWHILE = 0.05
_ROWS, _BATCH_BYTES = 4096, 1 << 20

_EMPTY = hashlib.sha256().hexdigest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Gather rows into Arrow batches of bounded length, and of bounded size of the column ``text``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 0 if text is None else len(row[text])
        if len(held) == _ROWS or size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order: turn, role, begin of the text, digest of the text."""
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.withColumn("begin", F.substring("text", 1, 32)).withColumn("digest", F.unhex(F.md5("text")))


_ORDER = ["turn", "role", "begin", "digest"]  # nulls come first


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order: counts, and the string of symbols."""
    def conversations() -> Iterator[tuple]:
        for conv_id, turns in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            first = last = None
            distinct = illegal = 0
            faults, symbols, before = Counter(), bytearray(), None
            for _, turn, initial, fault in turns:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                faults[fault] += 1
                symbol = initial if initial in ("s", "u", "a") else "o"
                symbols += ("x" if fault in ("b", "d") else symbol.upper() if fault else symbol).encode()
            gaps = 0 if first is None else last - first + 1 - distinct
            yield conv_id, gaps, faults["b"], faults["d"], faults["t"], illegal, symbols.decode()

    return _batches(conversations(), ["conv_id", *_COUNTS, "sequence"], [pa.int64()] * 6 + [pa.string()], 6)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_COUNT_TYPES = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "


def role_sequences(turns: DataFrame) -> DataFrame:
    """Per conversation: ``gaps`` in the turn numbers, turns by fault, ``illegal`` neighbours and the ``sequence`` of symbols."""
    rows = _in_order(turns)
    kept = F.rtrim("text", F.lit(_BLANKS))
    rows = rows.select("conv_id", "turn", "role", "begin", "digest", F.when(kept == "", "b").when(
        ~F.right(kept, F.lit(1)).isin(".", "!", "?"), "t").otherwise("").alias("fault")).repartition("conv_id")
    # The window and the stream below both stay within the partitions by conversation.
    earlier = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn NULLS FIRST)") > 1
    fault = F.when(earlier & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", *_ORDER)
    return rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(
        _summary, _COUNT_TYPES + "sequence string")


def _pairs(grammar: Grammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for sequence, n in _rows(batches):
            short = grammar.shorten(sequence)
            counts[""] += n * len(short)
            for pair in map("".join, zip(short, short[1:])):
                counts[pair] += n
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["pair", "n"])
    return run


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Rules for the pairs of symbols that are most frequent over all sequences, round by round."""
    counted, grammar = sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("n")), Grammar()
    while grammar.size < MAX_RULES:
        pairs = counted.mapInArrow(_pairs(grammar), "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        found = dict(pairs.orderBy(F.desc("n"), "pair").limit(MAX_RULES).collect())  # a bounded number of rules
        symbols = found.pop("", 0)
        taken = grammar.extend(pair for pair, n in found.items() if n > 1)
        if sum(found[pair] for pair in taken) <= _WORTHWHILE * symbols:
            break
    return grammar


def _plan(grammar: Grammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        for batch in batches:
            out = []
            for sequence in batch.column("sequence").to_pylist():
                if sequence not in known:
                    if len(known) >= 100_000 or len(sequence) > 1000:
                        known.clear()
                    known[sequence] = grammar.cheapest(sequence)
                out.append(known[sequence])
            costs, audits = zip(*out)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits)],
                                             [*batch.schema.names[:-1], "cost", "audit"])
    return run


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Diagnosis and cheapest edits of every conversation.

    ``turns`` has the columns ``conv_id, turn, role, text``; a null role or text
    counts as one space.  Turns are taken in the order of ``turn``, nulls
    first, and those with equal numbers by role and text.  A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).

    ``audit`` holds one letter per edit: K keeps a turn, R gives it the role
    that is due (cost 2), D deletes it (3; blank and duplicate turns have to
    go) and I inserts an empty turn (2).  A truncated turn that stays adds 1.
    Of equally cheap edits the first in the alphabet are taken.  A null
    ``conv_id`` is a conversation like any other; other columns are ignored.
    """
    stage = Stage(turns.sparkSession, "conversations")
    sequences = stage.write(role_sequences(turns), "sequences")
    plans = sequences.mapInArrow(_plan(learn_grammar(sequences)), _COUNT_TYPES + "cost bigint, audit string")
    return stage.write(plans, "plans")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits; its plan comes before its turns."""
    def turns() -> Iterator[tuple]:
        for conv_id, rows in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            edits, position, answer = next(rows)[1], 0, False
            for edit in edits:
                due = "assistant" if answer else "user"
                role, text = (due, "") if edit == INSERT else next(rows)[2:]
                if edit == DELETE:
                    continue
                role = due if edit == REROLE else role
                answer = role.startswith("u")
                yield conv_id, position, role, text
                position += 1

    return _batches(turns(), ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()], 3)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, position, role, text``, given the result of :func:`plan_repairs`.

    All turns of a conversation follow each other in one partition.
    """
    rows = _in_order(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, "conv_id bigint, position bigint, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, turns in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, position, role, text in turns:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(digests(), ["conv_id", "sha256"], [pa.int64(), pa.string()])


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as lines ``role:text``.

    ``repaired`` must come straight from :func:`repair_turns`, whose order it relies on.
    """
    return repaired.mapInArrow(_digest, "conv_id bigint, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Diagnosis, edits and digest of the repaired text for every ``conv_id`` of ``conversations``.

    Conversations without any turn have zeros, no edits and the digest of an empty text.
    """
    plans = plan_repairs(turns)
    digests = digest_conversations(repair_turns(turns, plans)).withColumnRenamed("conv_id", "_id")
    every = conversations.select(F.col("conv_id").cast("bigint").alias("_every")).distinct()
    joined = every.join(plans, F.col("_every").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("_every").eqNullSafe(F.col("_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in [*_COUNTS, "cost"]]
    return joined.select(F.col("_every").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.lit(_EMPTY)).alias("repaired_sha256"))
