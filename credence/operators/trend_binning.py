"""Bins of the highest information value under a trend of the event rate.

Fine bins in order of value are joined into runs.  The best division is found
by a dynamic programme over the last run and the phase of the trend: still
rising, or falling after a rise.  Falling and valley-shaped trends are the same
with the classes swapped.  A feature has a few dozen fine bins, so this works on
counts of a bounded size, while Spark does the counting.
"""

from __future__ import annotations

import math

#: In the order in which ties are decided.
TRENDS = ("ascending", "descending", "peak", "valley")

Runs = list[tuple[int, int]]


def iv_part(events: int, non_events: int, all_events: int, all_non_events: int) -> float:
    """What a run adds to the information value; 0 if it lacks either class."""
    if not events or not non_events:
        return 0.0
    good, bad = non_events / all_non_events, events / all_events
    return (good - bad) * math.log(good / bad)


def best_runs(counts: list[tuple[int, int]], totals: tuple[int, int]) -> dict[str, tuple[float, Runs] | None]:
    """For each trend the highest information value and its runs of fine bins.

    ``counts`` holds events and non-events of each fine bin, ``totals`` those of
    the whole table.  Every run holds both classes, and there are two or more.
    A trend that no division follows has None.
    """
    found = {}
    for rising, peaked, swapped in (("ascending", "peak", False), ("descending", "valley", True)):
        found[rising], found[peaked] = _rising_and_peaked(counts, totals, swapped)
    return found


def _rising_and_peaked(counts, totals, swapped):
    size = len(counts)
    sums = [(0, 0)]
    for events, non_events in counts:
        sums.append((sums[-1][0] + events, sums[-1][1] + non_events))

    def run(begin, end):
        return sums[end][0] - sums[begin][0], sums[end][1] - sums[begin][1]

    def rises(a, b):
        # Rates are compared in whole numbers.
        return a[0] * b[1] < b[0] * a[1] if not swapped else a[0] * b[1] > b[0] * a[1]

    # (value, runs) of the best division up to the end of the last run, by phase.
    first, rising, falling = {}, {}, {}
    for end in range(1, size + 1):
        for begin in range(end):
            here = run(begin, end)
            if not here[0] or not here[1]:
                continue
            part = iv_part(*here, *totals)
            if not begin:
                first[begin, end] = (part, [(begin, end)])
                continue
            up, down = [], []
            for before in range(begin):
                last = run(before, begin)
                if rises(last, here):
                    up += [found[before, begin] for found in (first, rising) if (before, begin) in found]
                elif rises(here, last):
                    down += [found[before, begin] for found in (rising, falling) if (before, begin) in found]
            for options, found in ((up, rising), (down, falling)):
                if options:
                    value, runs = max(options, key=lambda option: option[0])
                    found[begin, end] = (value + part, [*runs, (begin, end)])
    return tuple(max((best for (_, end), best in found.items() if end == size),
                     key=lambda option: option[0], default=None) for found in (rising, falling))
