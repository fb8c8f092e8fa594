"""Byte automata: regular expressions compiled to minimal transition arrays.

``compile_rules`` turns a list of patterns into one deterministic automaton by
subset construction and merges equivalent states, so that a single pass over
the bytes follows every pattern at once.  The supported syntax is what byte
rules need: literals, ``\\xHH`` and escaped characters, classes, groups,
alternation and the quantifiers ``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """``table[state * width + byte_class[b]]`` is the next state.

    State 0 is dead (no pattern can match any more) and state 1 is the start.
    ``accepts`` and ``alive`` are bit sets of patterns per state: those that
    match up to here, and those that still can.
    """

    table: np.ndarray
    width: int
    byte_class: np.ndarray
    accepts: np.ndarray
    alive: np.ndarray


class _Nfa:
    """States with empty moves and byte-set moves, built from a pattern."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.moves: list[tuple[int, int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        self.text, self.at = pattern, 0
        ends = self._alternatives()
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return ends

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _alternatives(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            begin, end = self._sequence()
            self.empty[first].append(begin)
            self.empty[end].append(last)
            if self._peek() != "|":
                return first, last
            self._take()

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self._peek() and self._peek() not in "|)":
            at = self.at
            begin, end = self._atom()
            after = self.at
            least, most = self._quantifier()
            resume = self.at

            def again():
                self.at = at
                ends = self._atom()
                return ends

            for i in range(max(least, most or least + (most is None))):
                if i:
                    begin, end = again()
                self.empty[last].append(begin)
                skip, last = last, self.state()
                self.empty[end].append(last)
                if i >= least:
                    self.empty[skip].append(last)
            if most is None:
                self.empty[end].append(begin)
            self.at = max(after, resume)
        return first, last

    def _quantifier(self) -> tuple[int, int | None]:
        mark = self._peek()
        if mark and mark in "?*+":
            self._take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        if mark == "{":
            end = self.text.index("}", self.at)
            low, comma, high = self.text[self.at + 1:end].partition(",")
            self.at = end + 1
            return int(low), (int(high) if high else None) if comma else int(low)
        return 1, 1

    def _atom(self) -> tuple[int, int]:
        if self._peek() == "(":
            self._take()
            if self.text.startswith("?:", self.at):
                self.at += 2
            ends = self._alternatives()
            self._take()
            return ends
        allowed = self._class() if self._peek() == "[" else 1 << self._byte()
        begin, end = self.state(), self.state()
        self.moves[begin] = (allowed, end)
        return begin, end

    def _byte(self) -> int:
        mark = self._take()
        if mark == "\\":
            mark = self._take()
            if mark == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return ord(mark)

    def _class(self) -> int:
        self._take()
        negated = self._peek() == "^"
        if negated:
            self._take()
        allowed = 0
        while self._peek() != "]":
            low = high = self._byte()
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self._take()
                high = self._byte()
            allowed |= (1 << high + 1) - (1 << low)
        self._take()
        return ~allowed & (1 << 256) - 1 if negated else allowed


def compile_rules(patterns: list[str], anywhere: bool = False) -> Automaton:
    """Compile patterns into one minimal automaton.

    With ``anywhere`` a match may begin at any byte, and once a pattern has
    matched the automaton stays in that accepting state: the state at the end
    of a text tells whether it holds any match.
    """
    nfa = _Nfa()
    first = nfa.state()
    final = {}
    for rule, pattern in enumerate(patterns):
        begin, end = nfa.add(pattern)
        nfa.empty[first].append(begin)
        final[end] = 1 << rule

    reach = [_closure(nfa, state) for state in range(len(nfa.empty))]
    byte_class, samples = _byte_classes({m[0] for m in nfa.moves if m})
    step = [{} if m is None else {k: m[1] for k, b in enumerate(samples) if m[0] >> b & 1}
            for m in nfa.moves]

    # Only states that read a byte or accept tell subsets apart.
    reach = [frozenset(s for s in r if nfa.moves[s] or s in final) for r in reach]
    start = reach[first]
    numbers = {frozenset(): 0, start: 1}
    subsets, rows, accepts = [frozenset(), start], [], []
    for subset in subsets:
        mask = 0
        for state in subset:
            mask |= final.get(state, 0)
        accepts.append(mask)
        if anywhere and mask:
            rows.append([numbers[subset]] * len(samples))
            continue
        following = [set(start) if anywhere else set() for _ in samples]
        for state in subset:
            for k, target in step[state].items():
                following[k] |= reach[target]
        row = []
        for subset_after in map(frozenset, following):
            if subset_after not in numbers:
                numbers[subset_after] = len(subsets)
                subsets.append(subset_after)
            row.append(numbers[subset_after])
        rows.append(row)
    return _minimise(np.array(rows), np.array(accepts), byte_class)


def _closure(nfa: _Nfa, state: int) -> set[int]:
    seen, todo = {state}, [state]
    while todo:
        for target in nfa.empty[todo.pop()]:
            if target not in seen:
                seen.add(target)
                todo.append(target)
    return seen


def _byte_classes(sets: set[int]) -> tuple[np.ndarray, list[int]]:
    """Bytes that no pattern tells apart share a class; one sample of each."""
    seen: dict[tuple, int] = {}
    ordered = sorted(sets)
    classes = [seen.setdefault(tuple(s >> b & 1 for s in ordered), len(seen)) for b in range(256)]
    return np.array(classes, np.uint8), [classes.index(k) for k in range(len(seen))]


def _minimise(rows: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray) -> Automaton:
    """Split states by what they accept, then by where they lead, until stable."""
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        signature = np.column_stack([group, group[rows]])
        finer = np.unique(signature, axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    # The dead state becomes 0 and the start 1.
    _, first = np.unique(group, return_index=True)
    lead = [group[0], group[1]]
    order = lead + [g for g in range(len(first)) if g not in lead]
    number = np.empty(len(first), np.int64)
    number[order] = range(len(first))
    keep = first[order]
    table, accepts = number[group[rows[keep]]], accepts[keep]
    alive = accepts.copy()
    while True:
        wider = alive | np.bitwise_or.reduce(alive[table], axis=1)
        if (wider == alive).all():
            break
        alive = wider
    return Automaton(table.astype(np.int32).ravel(), table.shape[1], byte_class, accepts, alive)
