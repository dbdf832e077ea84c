"""Repairs of conversations against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import Counter

from keelson.llm.conversations import plan_repairs, repair_report, repair_turns
from keelson.llm.turn_grammar import Grammar

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _search(symbols):
    """Cheapest edits by trying all, cheaper ones and earlier letters first."""
    heap = [(0, "", 0, 0)]
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(symbols) and state in (0, 3):
            return cost, edits
        due = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 2, edits + "I", at, due))
        if at < len(symbols):
            symbol, extra = symbols[at], int(symbols[at].isupper())
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            if symbol != "x":
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, due))
                if (state, symbol.lower()) in _KEPT:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, _KEPT[state, symbol.lower()]))


def test_rules_change_no_result():
    draw = random.Random(1)
    sequences = ["".join(draw.choice("xsuaoSUAOuauaua") for _ in range(draw.randrange(7))) for _ in range(200)]
    grammar = Grammar()
    for _ in range(4):
        pairs = Counter(s[i:i + 2] for s in map(grammar.shorten, sequences) for i in range(len(s) - 1))
        assert grammar.extend(p for p, _ in pairs.most_common())
    assert sum(len(grammar.shorten(s)) for s in sequences) < 0.6 * sum(map(len, sequences))
    for sequence in sequences:
        assert grammar.cheapest(sequence) == _search(sequence)
    long = "".join(draw.choice("xsuaoSUAOuauaua") for _ in range(5000))
    assert grammar.cheapest(long) == Grammar().cheapest(long)


def test_report_on_small_conversations(spark):
    rows = [(1, 0, "user", "Hi.", "z"), (1, 1, "assistant", "Yes!\n", "z"),
            (2, 0, "user", "Hi.", "z"), (2, 0, "user", "Hi.", "z"), (2, 3, "user", "Well", "z"),
            (3, None, None, None, "z"), (None, 5, "system", "Be brief.", "z"), (None, 6, "user", "So?", "z"),
            (None, 7, "assistant", "So.", "z")]
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id bigint")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns, every).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Yes!\n")),
        # The copy has to go; the last user turn becomes the answer, though it breaks off.
        2: (2, 0, 1, 1, 2, 6, "KDR", digest("user:Hi.\nassistant:Well")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:So?\nassistant:So.")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_repaired_turns_and_long_conversation(spark):
    rows = [(7, i, "user", f"Line {i}.", "z") for i in range(6000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    assert plans.first().cost == 6000  # every second turn becomes the assistant's
    repaired = sorted(repair_turns(turns, plans).collect(), key=lambda r: r.position)
    assert [r.role for r in repaired] == ["user", "assistant"] * 3000
    assert [r.text for r in repaired] == [r[3] for r in rows]


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_report(turns, turns).count() == 0
