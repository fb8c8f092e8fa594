"""Exact quantiles against NumPy, on made-up skewed, tied and missing values."""

import numpy as np
import pytest

from credence.operators import quantiles
from credence.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def _columns():
    draw = np.random.default_rng(5)
    return {
        "skewed": draw.lognormal(0, 4, 30_000),
        "tied": np.where(draw.random(20_000) < 0.6, 7.0, draw.integers(0, 12, 20_000)).astype(float),
        "negative": -draw.random(999),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([3.0]),
        None: draw.normal(size=50),
    }


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_quantiles_equal_numpy_whatever_the_sketch(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    columns = _columns()
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    rows += [("skewed", None)] * 500 + [("empty", None)] * 3
    long = spark.createDataFrame(rows, "feature string, x double").repartition(7)
    got = {r["feature"]: r["quantiles"] for r in exact_quantiles(long, ["feature"], PROBS).collect()}
    del columns[None]  # Rows without a group do not count.
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        assert got[name] == pytest.approx(list(np.quantile(values, PROBS)), rel=1e-12), name


def test_no_rows_and_too_many_groups(spark, monkeypatch):
    long = spark.range(10).selectExpr("id AS feature", "id AS x")
    assert not exact_quantiles(long.where("x < 0"), ["feature"], [0.5]).collect()
    monkeypatch.setattr(quantiles, "MOST_GROUPS", 9)
    with pytest.raises(ValueError, match="10 groups"):
        exact_quantiles(long, ["feature"], [0.5])
