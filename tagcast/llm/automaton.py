"""Byte automata: several patterns compiled into one deterministic transition table.

Patterns are parsed by Python's own regular-expression parser, joined into one
non-deterministic automaton, made deterministic by subset construction, and
minimised. The result is a flat table that takes one lookup per byte.
"""

from __future__ import annotations

import numpy as np
from re import _constants as op
from re import _parser as parser

SYMBOLS = 256


class _Fragments:
    """States and edges of the non-deterministic automaton under construction."""

    def __init__(self, ignore_case: bool, reverse: bool):
        self.free: list[list[int]] = []
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.ignore_case, self.reverse = ignore_case, reverse

    def state(self) -> int:
        self.free.append([])
        self.edges.append([])
        return len(self.free) - 1

    def add(self, items, start: int) -> int:
        """Add a parsed sequence after ``start`` and return its last state."""
        for kind, value in reversed(items) if self.reverse else items:
            start = self._item(kind, value, start)
        return start

    def _item(self, kind, value, start: int) -> int:
        if kind is op.SUBPATTERN:
            return self.add(value[-1], start)
        if kind is op.BRANCH:
            end = self.state()
            for branch in value[1]:
                self.free[self.add(branch, start)].append(end)
            return end
        if kind is op.MAX_REPEAT:
            least, most, items = value
            for _ in range(least):
                start = self.add(items, start)
            if most is op.MAXREPEAT:
                again = self.state()
                self.free[start].append(again)
                self.free[self.add(items, again)].append(again)
                return again
            end = self.state()
            for _ in range(most - least):
                self.free[start].append(end)
                start = self.add(items, start)
            self.free[start].append(end)
            return end
        end = self.state()
        self.edges[start].append((frozenset(self._bytes(kind, value)), end))
        return end

    def _bytes(self, kind, value) -> set[int]:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.IN:
            found = set()
            for part, what in value:
                if part is op.LITERAL:
                    found.add(what)
                elif part is op.RANGE:
                    found.update(range(what[0], what[1] + 1))
                else:
                    raise ValueError(f"unsupported in a byte set: {part}")
        else:
            raise ValueError(f"unsupported in a rule: {kind}")
        if self.ignore_case:
            found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        return found


class Automaton:
    """Transition table over premultiplied states, with the patterns that each state accepts.

    ``search`` automata look for matches that begin anywhere; others only for
    those that begin where they are started. ``reverse`` ones read backwards.
    """

    def __init__(self, patterns: list[tuple[str, bool]], search: bool, reverse: bool = False):
        nodes = _Fragments(False, reverse)
        first = nodes.state()
        ends = {}
        for number, (pattern, ignore_case) in enumerate(patterns):
            nodes.ignore_case = ignore_case
            begin = nodes.state()
            nodes.free[first].append(begin)
            ends[nodes.add(list(parser.parse(pattern)), begin)] = number
        table, accepts = self._subsets(nodes, first, ends, search)
        self._minimise(table, accepts)

    @staticmethod
    def _subsets(nodes, first, ends, search):
        def closure(states):
            found, rest = set(states), list(states)
            while rest:
                for state in nodes.free[rest.pop()]:
                    if state not in found:
                        found.add(state)
                        rest.append(state)
            return frozenset(found)

        # Bytes that no edge tells apart share one column until the table is complete.
        kinds: dict[tuple, int] = {}
        every = sorted({symbols for edges in nodes.edges for symbols, _ in edges}, key=sorted)
        column = [kinds.setdefault(tuple(symbol in symbols for symbols in every), len(kinds)) for symbol in range(SYMBOLS)]
        samples = [column.index(number) for number in range(len(kinds))]
        start = closure([first])
        numbers, queue, rows, accepts = {start: 0}, [start], [], []
        for subset in queue:
            accepts.append(sum(1 << number for number in {ends[s] for s in subset if s in ends}))
            edges = [edge for state in subset for edge in nodes.edges[state]]
            row = []
            for sample in samples:
                target = {state for symbols, state in edges if sample in symbols}
                after = closure(target | {first} if search else target)
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                row.append(numbers[after])
            rows.append(row)
        return np.array(rows)[:, column], np.array(accepts)

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        groups = np.unique(accepts, return_inverse=True)[1]
        while True:
            signature = np.column_stack([groups, groups[table]])
            _, first, refined = np.unique(signature, axis=0, return_index=True, return_inverse=True)
            refined = refined.reshape(-1)
            if len(first) == groups.max() + 1:
                break
            groups = refined
        # States that accept come last, so that one comparison tells them.
        order = np.argsort(accepts[first] != 0, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.start = int(place[refined[0]]) * SYMBOLS
        self.next = (place[refined[table[first[order]]]] * SYMBOLS).ravel().tolist()
        self.accepts = accepts[first[order]].tolist()
        self.accepting = self.accepts.index(next(filter(None, self.accepts))) * SYMBOLS
        self.size = len(order)
        dead = np.flatnonzero((table[first[order]] == first[order][:, None]).all(axis=1) & (accepts[first[order]] == 0))
        self.dead = int(dead[0]) * SYMBOLS if len(dead) else -1

    def touches(self, data: bytes) -> bool:
        """Whether any pattern ends anywhere in the data."""
        following, accepting, state = self.next, self.accepting, self.start
        for byte in data:
            state = following[state + byte]
            if state >= accepting:
                return True
        return False

    def last_ends(self, data: bytes) -> list[tuple[int, int]]:
        """(end, pattern) wherever a pattern matches up to ``end`` but not one byte further."""
        following, accepts, state, open_, found = self.next, self.accepts, self.start, 0, []
        for place, byte in enumerate(data):
            state = following[state + byte]
            now = accepts[state // SYMBOLS]
            if closed := open_ & ~now:
                found += [(place, n) for n in range(closed.bit_length()) if closed >> n & 1]
            open_ = now
        return found + [(len(data), n) for n in range(open_.bit_length()) if open_ >> n & 1]

    def farthest(self, data: bytes, end: int, floor: int) -> int | None:
        """Reading backwards from ``end``: the smallest start, not below ``floor``, of a match."""
        following, state, start = self.next, self.start, None
        for place in range(end - 1, floor - 1, -1):
            state = following[state + data[place]]
            if state >= self.accepting:
                start = place
            elif state == self.dead:
                break
        return start
