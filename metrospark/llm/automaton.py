"""Compile regular expressions into one deterministic automaton over bytes.

The expressions may use literals, ``\x20``-style and punctuation escapes, sets,
groups, ``(?i:...)``, ``|`` and the repetitions ``? * + {n} {n,}``.  Their
positions form a non-deterministic automaton without empty steps; the subset
construction and a minimisation turn it into transition arrays.

The automaton reads a text from its end to its start.  After each byte its state
tells which expressions have a match that starts at this byte, so one pass gives
the starts of all matches of all expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from operator import getitem
from typing import NamedTuple

import numpy as np

_TOKEN = re.compile(r"\(\?i:|\(\?:|\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+,?\}|.", re.S)
_ITEM = re.compile(r"(\\x[0-9a-fA-F]{2}|\\.|.)(?:-(\\x[0-9a-fA-F]{2}|\\.|[^\]]))?", re.S)


def _byte(token: str) -> int:
    return int(token[2:], 16) if token[:2] == "\\x" else ord(token[-1])


class _Part(NamedTuple):
    """A piece of an expression: may it be empty, and which positions begin and end it."""

    empty: bool
    first: frozenset[int]
    last: frozenset[int]


class _Parser:
    """Positions of one or more expressions, and which may follow which."""

    def __init__(self) -> None:
        self.bytes: list[frozenset[int]] = []
        self.before: list[set[int]] = []  # position -> positions that may stand before it

    def parse(self, pattern: str) -> _Part:
        self.tokens, self.at = _TOKEN.findall(pattern), 0
        return self._either(False)

    def _next(self) -> str:
        return self.tokens[self.at] if self.at < len(self.tokens) else ""

    def _either(self, fold: bool) -> _Part:
        parts = [self._row(fold)]
        while self._next() == "|":
            self.at += 1
            parts.append(self._row(fold))
        join = lambda sets: frozenset().union(*sets)
        return _Part(any(p.empty for p in parts), join(p.first for p in parts), join(p.last for p in parts))

    def _row(self, fold: bool) -> _Part:
        out = _Part(True, frozenset(), frozenset())
        while self._next() not in ("", "|", ")"):
            out = self._then(out, self._repeated(fold))
        return out

    def _then(self, a: _Part, b: _Part) -> _Part:
        for p in b.first:
            self.before[p] |= a.last
        return _Part(
            a.empty and b.empty,
            a.first | b.first if a.empty else a.first,
            a.last | b.last if b.empty else b.last,
        )

    def _repeated(self, fold: bool) -> _Part:
        start = self.at
        part, end = self._atom(fold), self.at
        sign = self._next()
        if sign in ("?", "*", "+"):
            self.at += 1
        elif sign[:1] == "{" and len(sign) > 1:
            for _ in range(int(sign.strip("{,}")) - 1):
                self.at = start
                copy = self._atom(fold)
                part, last = self._then(part, copy), copy
            self.at = end + 1
            if sign[-2] == ",":
                self._then(last, last)
        if sign in ("*", "+"):
            self._then(part, part)
        return part._replace(empty=True) if sign in ("?", "*") else part

    def _atom(self, fold: bool) -> _Part:
        token = self.tokens[self.at]
        self.at += 1
        if token[0] == "(":
            part = self._either(fold or token == "(?i:")
            self.at += 1
            return part
        if token[0] == "[" and len(token) > 1:
            found = (_ITEM.fullmatch(m[0]) for m in _ITEM.finditer(token[1:-1]))
            own = {b for m in found for b in range(_byte(m[1]), _byte(m[2] or m[1]) + 1)}
        else:
            own = {_byte(token)}
        if fold:
            own |= {ord(c) for b in own if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        self.bytes.append(frozenset(own))
        self.before.append(set())
        at = frozenset({len(self.bytes) - 1})
        return _Part(False, at, at)


class Automaton(NamedTuple):
    """``step[state, kind[byte]]`` is the next state; ``starts[state]`` has bit k set
    if expression k matches from the byte just read.  State 0 is the first."""

    kind: np.ndarray
    step: np.ndarray
    starts: np.ndarray


def compile_all(patterns: list[str]) -> Automaton:
    """One minimal automaton for all patterns."""
    parser = _Parser()
    parts = [parser.parse(p) for p in patterns]
    ends = frozenset().union(*(p.last for p in parts))
    member = np.array([[b in own for own in parser.bytes] for b in range(256)])
    kinds, kind = np.unique(member, axis=0, return_inverse=True)
    allowed = [frozenset(np.flatnonzero(row).tolist()) for row in kinds]

    states: dict[frozenset[int], int] = {frozenset(): 0}
    step: list[list[int]] = []
    for state in (queue := [frozenset()]):
        ready = ends.union(*(parser.before[p] for p in state))
        row = []
        for own in allowed:
            target = ready & own
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            row.append(states[target])
        step.append(row)
    starts = np.array([sum(1 << k for k, p in enumerate(parts) if p.first & s) for s in queue])
    return _minimal(Automaton(kind.ravel(), np.array(step), starts))


def _minimal(a: Automaton) -> Automaton:
    """Merge the states that no text tells apart."""
    group = np.unique(a.starts, return_inverse=True)[1].ravel()
    while True:
        seen = np.column_stack((group, group[a.step]))
        _, first, finer = np.unique(seen, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == group.max() + 1:
            break
        group = finer
    order = np.argsort(first)  # state 0 stays first
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return Automaton(a.kind, number[finer[a.step[first[order]]]], a.starts[first[order]])


class Scanner:
    """The automaton with each state as a list of the 256 next states.

    A state's list is longer than 256 by the number of its set of expressions, so
    the whole pass over a text runs in C.
    """

    def __init__(self, automaton: Automaton):
        self.sets, which = np.unique(automaton.starts, return_inverse=True)
        rows: list[list] = [[] for _ in automaton.step]
        for row, to, extra in zip(rows, automaton.step, which.ravel().tolist(), strict=True):
            row += [rows[k] for k in to[automaton.kind].tolist()] + [None] * extra
        self.first = rows[0]

    def starts(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(offset, set of expressions) wherever a match starts, in text order."""
        passed = accumulate(text[::-1], getitem, initial=self.first)
        seen = np.fromiter(map(len, passed), np.uint16, len(text) + 1)[::-1]
        for at in np.flatnonzero(seen > 256).tolist():
            yield at, int(self.sets[seen[at] - 256])
