"""The cheapest edits that turn a sequence of roles into a well-formed conversation.

A well-formed conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, the assistant last. The lattice has a node for
each number of turns read and each last role written; an edit leads from node to
node. Bidirectional Dijkstra walks it from both ends. It goes on until no cheaper
or equally cheap meeting is possible, so that among all cheapest edits the
alphabetically first ones are found.

A turn is one letter: its role's initial, ``-`` for other roles, in upper case if
its text breaks off, and ``x`` if it has to go.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, BROKEN_OFF_COST = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (START, ASSISTANT)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# Longer conversations are solved in blocks of so many turns, between all states at their borders.
BLOCK = 256

Label = tuple[int, str]


def wanted(state: int) -> str:
    """The role that a new or changed turn takes after ``state``."""
    return "a" if state == USER else "u"


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn read in ``state``: letter, cost and the state after it."""
    yield DELETE, DELETE_COST, state
    if turn != "x":
        cost, role, new = BROKEN_OFF_COST if turn.isupper() or turn == "_" else 0, turn.lower(), wanted(state)
        if role in AFTER[state]:
            yield KEEP, cost, AFTER[state][role]
        if role != new:
            yield REROLE, cost + REROLE_COST, AFTER[state][new]


def _steps_from(turns: str, at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    yield INSERT, INSERT_COST, (at, AFTER[state][wanted(state)])
    if at < len(turns):
        for letter, cost, after in _edits(turns[at], state):
            yield letter, cost, (at + 1, after)


def _steps_to(turns: str, at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    for before in STATES:
        if AFTER[before][wanted(before)] == state:
            yield INSERT, INSERT_COST, (at, before)
        if at:
            for letter, cost, after in _edits(turns[at - 1], before):
                if after == state:
                    yield letter, cost, (at - 1, before)


@lru_cache(1 << 16)
def cheapest(turns: str, start: int = START, ends: tuple[int, ...] = ENDS) -> Label | None:
    """Cost and letters of the cheapest edits from ``start`` to one of ``ends``, the alphabetically first if several are; None if there is no way.

    Free edits read a turn. Taking equally near nodes in order of the turns read
    so far settles each node with its alphabetically first label, from either end.
    """
    n = len(turns)
    forward: dict[tuple[int, int], Label] = {(0, start): (0, "")}
    reverse: dict[tuple[int, int], Label] = {(n, end): (0, "") for end in ends}
    near, far = [(0, 0, start)], [(0, 0, end) for end in ends]
    heapq.heapify(far)
    best = 0 if n == 0 and start in ends else float("inf")
    while near and far and near[0][0] + far[0][0] <= best:
        ahead = near[0] <= far[0]
        heap, labels, others = (near, forward, reverse) if ahead else (far, reverse, forward)
        cost, read, state = heapq.heappop(heap)
        at = read if ahead else n - read
        known, letters = labels[at, state]
        if cost > known:
            continue
        for letter, more, node in (_steps_from if ahead else _steps_to)(turns, at, state):
            label = (cost + more, letters + letter if ahead else letter + letters)
            if node not in labels or label < labels[node]:
                if node not in labels or label[0] < labels[node][0]:
                    heapq.heappush(heap, (label[0], node[0] if ahead else n - node[0], node[1]))
                labels[node] = label
                if node in others:
                    best = min(best, label[0] + others[node][0])
    crossings = [(forward[node][0] + reverse[node][0], forward[node][1] + reverse[node][1]) for node in forward.keys() & reverse.keys()]
    return min(crossings, default=None)


def repair(turns: str) -> Label:
    """Cost and letters of the cheapest edits of a whole conversation."""
    if len(turns) <= BLOCK:
        return cheapest(turns)
    reached: dict[int, Label] = {START: (0, "")}
    for first in range(0, len(turns), BLOCK):
        block, last = turns[first : first + BLOCK], first + BLOCK >= len(turns)
        found: dict[int, Label] = {}
        for state, (cost, letters) in reached.items():
            for end in ENDS if last else STATES:
                more = cheapest(block, state, (end,))
                if more is not None:
                    label = (cost + more[0], letters + more[1])
                    found[end] = min(found.get(end, label), label)
        reached = found
    return min(reached.values())
