"""Cheapest repairs of role sequences, with a grammar of what the sequences share.

A conversation is a string with one letter for each turn: its role's initial and its fault. A
legal one is empty, or an optional system turn and then pairs of a user and an assistant turn.

Each letter has a min-plus transfer matrix: for each pair of states before and after it, the
cheapest edits and what they cost. Re-Pair replaces frequent pairs of letters by new ones. A new
letter's matrix is the product of the pair's, so it is worked out once and serves all conversations.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Roles that count, by initial; the last stands for any other.
ROLES = "suax"
#: What can be wrong with a turn: nothing, cut off before its end, or blank or repeated and so to be deleted.
FINE, TRUNCATED, LOST = range(3)
RETITLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5
#: Turns that one grammar rule may cover.
RULE_TURNS = 1024

#: States: at the start, after a system, a user, or an assistant turn; and where each role leads.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_LEGAL_ENDS = (0, 3)
_FIRST_LETTER, _FIRST_RULE = ord("a"), 0xE000

Edits = tuple[int, str]
Matrix = dict[tuple[int, int], Edits]


def letter(role: int, fault: int) -> str:
    """The letter of a turn, by its place in ``ROLES`` and its fault."""
    return chr(_FIRST_LETTER + 3 * role + fault)


def _needed(state: int) -> str:
    """The user or assistant turn that may follow a state."""
    return "a" if state == 2 else "u"


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits for both parts. Of equally cheap ones, the first in ASCII order.

    Equally cheap edits of the same turns never begin with one another, as further letters would
    cost more. So the first of each part make the first of the whole.
    """
    product: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for end in range(len(_NEXT)):
            if (more := right.get((middle, end))) is not None:
                found = (cost + more[0], edits + more[1])
                if (start, end) not in product or found < product[start, end]:
                    product[start, end] = found
    return product


def _insertions() -> Matrix:
    """What inserted turns alone can do, in as many as are ever needed."""
    step = {(state, _NEXT[state][_needed(state)]): (INSERT, "I") for state in range(len(_NEXT))}
    none = {(state, state): (0, "") for state in range(len(_NEXT))}
    return multiply(none | step, none | step)


INSERTIONS = _insertions()


def _turn_matrix(role: str, fault: int) -> Matrix:
    edits: Matrix = {(state, state): (DELETE, "D") for state in range(len(_NEXT))}
    if fault != LOST:
        extra = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        for state, leads in enumerate(_NEXT):
            changes = [(leads[_needed(state)], (RETITLE + extra, "R"))]
            if role in leads:
                changes.append((leads[role], (extra, "K")))
            for end, change in changes:
                edits[state, end] = min(change, edits.get((state, end), change))
    return multiply(INSERTIONS, edits)


class Grammar:
    """Matrices of all letters and rules. Rules are pairs of letters, in the order of their making."""

    def __init__(self, rules: list[str]):
        self.rules = [(pair, chr(_FIRST_RULE + i)) for i, pair in enumerate(rules)]
        self.matrices = {letter(i, fault): _turn_matrix(role, fault)
                         for i, role in enumerate(ROLES) for fault in (FINE, TRUNCATED, LOST)}
        # First and last role, and neighbours inside that may not follow each other.
        self.roles = {letter(i, fault): (role, role, 0) for i, role in enumerate(ROLES) for fault in (FINE, TRUNCATED, LOST)}
        for pair, name in self.rules:
            self.matrices[name] = multiply(*map(self.matrices.__getitem__, pair))
            self.roles[name] = self._join(*map(self.roles.__getitem__, pair))

    @staticmethod
    def _join(left: tuple[str, str, int], right: tuple[str, str, int]) -> tuple[str, str, int]:
        return left[0], right[1], left[2] + right[2] + (left[1] + right[0] not in ("su", "ua", "au"))

    def repair(self, turns: str) -> tuple[int, int, str]:
        """Illegal neighbours, the least cost of a repair, and its edits."""
        for pair, name in self.rules:
            turns = turns.replace(pair, name)
        roles = None
        # For each state: its cost, and a rope of the edits that led to it, the latest first.
        reached: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
        for matrix in [*map(self.matrices.__getitem__, turns), INSERTIONS]:
            following: dict[int, tuple[int, tuple | None]] = {}
            for (start, end), (cost, edits) in matrix.items():
                if start in reached:
                    total, rope = reached[start][0] + cost, (edits, reached[start][1])
                    if end not in following or total < following[end][0] or \
                            total == following[end][0] and _before(rope, following[end][1]):
                        following[end] = total, rope
            reached = following
        for name in turns:
            roles = self.roles[name] if roles is None else self._join(roles, self.roles[name])
        (cost, rope), *others = [reached[state] for state in _LEGAL_ENDS if state in reached]
        for total, other in others:
            if total < cost or total == cost and _before(other, rope):
                cost, rope = total, other
        return roles[2] if roles else 0, cost, "".join(reversed(list(_parts(rope))))


def _parts(rope: tuple | None) -> Iterator[str]:
    while rope is not None:
        edits, rope = rope
        yield edits


def _before(one: tuple | None, other: tuple | None) -> bool:
    """Whether a rope comes first in ASCII order. Only what follows their last common part is read."""
    ends: tuple[list[str], list[str]] = ([], [])
    while one is not other:
        for end, (edits, _) in zip(ends, (one, other), strict=True):
            end.append(edits)
        one, other = one[1], other[1]
    return "".join(reversed(ends[0])) < "".join(reversed(ends[1]))


def repaired(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns after a repair: each one's number before it (None if inserted), and its new role if it has one."""
    state = number = 0
    for edit in edits:
        number += edit != "I"
        if edit == "D":
            continue
        role = _needed(state) if edit in "RI" else ROLES[(ord(turns[number - 1]) - _FIRST_LETTER) // 3]
        state = _NEXT[state][role]
        yield (None if edit == "I" else number), (None if edit == "K" else {"u": "user", "a": "assistant"}[role])
