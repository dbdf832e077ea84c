"""Cheapest edits of role sequences, computed once per rule of a grammar.

A conversation's turns are a string of symbols: the role's initial, upper case
if the text breaks off, or ``x`` for a turn that has to go.  Pairs of symbols
that are frequent over all conversations become rules (Re-Pair), so a sequence
shrinks to a few symbols.

The edits form a dynamic program over four states: nothing yet, after the
system turn, after a user turn, after an assistant turn.  A symbol's transfer
matrix holds, for each pair of states, the least cost of getting through the
symbol and the edits that do it.  The matrix of a rule is the min-plus product
of its two parts, so it is worked out once for all conversations.  Edits are
kept as ropes: a rule's edits point to those of its parts.
"""

from __future__ import annotations

from collections.abc import Iterable

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Rules are single characters from the private use area.
_FIRST_RULE, MAX_RULES = 0xE000, 6400

_STATES = range(4)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_EXPECTED = (2, 2, 3, 2)  # the state after a turn whose role the edit is free to choose
_FINAL = (0, 3)

Rope = str | tuple
Entry = tuple[int, Rope] | None


def rope_text(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        else:
            stack += (node[1], node[0])
    return "".join(out)


def _comes_before(a: Rope, b: Rope) -> bool:
    """Compare two ropes letter by letter, passing over parts that they share."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += (x[1], x[0]) if isinstance(x, tuple) else (x,)
            right += (y[1], y[0]) if isinstance(y, tuple) else (y,)
            continue
        common = min(len(x), len(y))
        if x[:common] != y[:common]:
            return x < y
        left += (x[common:],) if len(x) > common else ()
        right += (y[common:],) if len(y) > common else ()
    return bool(right)


def _best(a: Entry, b: Entry) -> Entry:
    """The cheaper of two ways, ties by the edits' letters.

    Equally dear ways between the same states never begin with one another (a
    longer one has more insertions), so the order holds whatever follows.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda e: e[0])
    return b if _comes_before(b[1], a[1]) else a


def _then(a: Entry, b: Entry) -> Entry:
    if a is None or b is None:
        return None
    return a[0] + b[0], (a[1], b[1]) if a[1] and b[1] else a[1] or b[1]


def _over(ways: Iterable[Entry]) -> Entry:
    best = None
    for way in ways:
        best = _best(best, way)
    return best


def product(a: list[list[Entry]], b: list[list[Entry]]) -> list[list[Entry]]:
    """Min-plus product of two transfer matrices."""
    return [[_over(_then(a[i][k], b[k][j]) for k in _STATES) for j in _STATES] for i in _STATES]


def _insertions() -> list[list[Entry]]:
    once = [[(INSERT_COST, INSERT) if _EXPECTED[i] == j else None for j in _STATES] for i in _STATES]
    none = [[(0, "") if i == j else None for j in _STATES] for i in _STATES]
    either = [[_best(none[i][j], once[i][j]) for j in _STATES] for i in _STATES]
    return product(either, either)


INSERTIONS = _insertions()  # two in a row lead back to a state where one more helps no further


def symbol_matrix(symbol: str) -> list[list[Entry]]:
    """Insertions before a turn, then one edit of the turn itself."""
    own: list[list[Entry]] = [[None] * 4 for _ in _STATES]
    extra = TRUNCATED_COST if symbol.isupper() else 0
    for state in _STATES:
        own[state][state] = (DELETE_COST, DELETE)
        if symbol != "x":
            rerole, keep = _EXPECTED[state], _KEPT.get((state, symbol.lower()))
            own[state][rerole] = _best(own[state][rerole], (REROLE_COST + extra, REROLE))
            if keep is not None:
                own[state][keep] = _best(own[state][keep], (extra, KEEP))
    return product(INSERTIONS, own)


class Grammar:
    """Rules for frequent pairs, in rounds, with the transfer matrix of every symbol."""

    def __init__(self) -> None:
        self.rounds: list[dict[str, str]] = []
        self.matrices = {symbol: symbol_matrix(symbol) for symbol in "xsuaoSUAO"}
        self.size = 0

    def shorten(self, sequence: str) -> str:
        for rules in self.rounds:
            out, at = [], 0
            while at < len(sequence):
                rule = rules.get(sequence[at:at + 2])
                out.append(rule or sequence[at])
                at += 2 if rule else 1
            sequence = "".join(out)
        return sequence

    def extend(self, pairs: Iterable[str]) -> list[str]:
        """Add a round of rules for the given pairs, most frequent first; returns the pairs taken.

        A pair is passed over if it could overlap with one taken before, as it
        would then no longer be as frequent; the next round counts anew.
        """
        rules: dict[str, str] = {}
        firsts, seconds = set(), set()
        for pair in pairs:
            if self.size < MAX_RULES and pair[0] not in seconds and pair[1] not in firsts and (pair[0] != pair[1] or pair[0] not in firsts):
                firsts.add(pair[0])
                seconds.add(pair[1])
                rules[pair] = chr(_FIRST_RULE + self.size)
                self.matrices[rules[pair]] = product(self.matrices[pair[0]], self.matrices[pair[1]])
                self.size += 1
        if rules:
            self.rounds.append(rules)
        return list(rules)

    def cheapest(self, sequence: str) -> tuple[int, str]:
        """Cost and edits that make a role sequence an optional system turn and whole user-assistant exchanges."""
        rest = [_over(INSERTIONS[i][j] for j in _FINAL) for i in _STATES]
        for symbol in reversed(self.shorten(sequence)):
            rest = [_over(_then(way, after) for way, after in zip(row, rest)) for row in self.matrices[symbol]]
        return rest[0][0], rope_text(rest[0][1])
