"""Statistics of many keys at once against pandas, on made-up rows."""

import numpy as np
import pandas as pd
import pytest

from credence.operators import group_statistics
from credence.operators.aggregate import rollup_cells, rollup_rows, statistic_cells
from credence.operators.group_statistics import Statistic


@pytest.fixture(scope="module")
def frame():
    draw = np.random.default_rng(3)
    key = np.where(draw.random(30_000) < 0.5, 7, draw.integers(0, 900, 30_000))
    x = np.round(draw.normal(5e6, 3, 30_000), 2)
    x[draw.random(30_000) < 0.3] = np.nan
    return pd.DataFrame({"k": key, "loan": draw.permutation(30_000), "x": x, "same": 0.1})


@pytest.mark.parametrize("most", [50_000, 400])
def test_statistics_of_keys_with_few_and_many_rows(spark, frame, monkeypatch, most):
    monkeypatch.setattr(group_statistics, "MOST_ROWS", most)
    df = spark.createDataFrame(frame).selectExpr("IF(k = 3, NULL, k) AS k", "loan", "nanvl(x, NULL) AS x", "same").repartition(6)
    cells = statistic_cells(["x", "same"]) + [
        ("rows", "SIZE", Statistic("SIZE")), ("even", "LAST", Statistic("LAST", "2 * loan + IF(loan % 3 = 0, 1, 0)"))]
    rows = rollup_rows(rollup_cells(df, "k", cells), "k", cells).toPandas()
    assert not rows.duplicated(["k", "feature", "stat"]).any()
    got = rows.fillna({"k": 3}).pivot(index="k", columns=["feature", "stat"], values="value")
    groups = frame.groupby("k")
    for name in ("x", "same"):
        for stat in ("min", "max", "mean", "var", "sum"):
            np.testing.assert_allclose(got[name, stat.upper()], groups[name].agg(stat), rtol=1e-7)
    assert (got["same", "VAR"].dropna() == 0).all()
    assert (got["rows", "SIZE"] == groups.size()).all()
    assert (got["even", "LAST"] == (groups["loan"].max() % 3 == 0)).all()


def test_rollup_shuffles_rows_and_no_partial_statistics(spark):
    cells = statistic_cells({f"f{i}": f"x + {i}" for i in range(50)})
    packed = rollup_cells(spark.range(9).selectExpr("id % 2 AS k", "id AS x"), "k", cells)
    assert "Aggregate" not in packed._jdf.queryExecution().optimizedPlan().toString()
