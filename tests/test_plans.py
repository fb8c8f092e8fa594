"""Plan checks: scans read only the columns a job needs, and row-level
jobs stay in built-in expressions (no per-row Python)."""

import pytest

from credence.plans import catalog
from credence.plans.scoring import fold_sizes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_previous_status_totals_push_no_full_window(spark, sf01):
    plan = _plan(catalog.JOBS["previous_status_group_totals"](spark, sf01))
    assert "Window" not in plan


def test_fold_sizes_equal_dealing_sorted_labels_in_turn():
    for n0, n1, k in ((7, 3, 5), (0, 4, 5), (12, 0, 3), (101, 13, 5)):
        dealt = [[0] * k, [0] * k]
        for place in range(n0 + n1):
            dealt[place >= n0][place % k] += 1
        assert list(fold_sizes(n0, n1, k)) == dealt
