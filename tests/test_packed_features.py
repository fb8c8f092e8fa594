"""Features held in one array per applicant, and bins fitted from them."""

import numpy as np
import pytest

from credence.functions.sql import ident
from credence.operators.aggregate import rollup_cells, rollup_rows, statistic_cells


def test_rollup_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, None), (3, float("inf"))], "k int, `a b` double")
    cells = statistic_cells({"F": ident("a b")}, "IF(abs({0}) < double('inf'), {0}, NULL)")
    packed = rollup_cells(df, "k", cells)
    assert packed.count() == 3
    got = {(r["k"], r["stat"]): r["value"] for r in rollup_rows(packed, "k", cells).collect()}
    assert [got[1, s] for s in ("MIN", "MAX", "MEAN", "VAR", "SUM")] == pytest.approx([2, 4, 3, 2, 6])
    assert [got[2, s] for s in ("MIN", "MEAN", "SUM")] == [None, None, 0] and got[3, "MAX"] is None
