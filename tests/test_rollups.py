"""Category statistics from counts against pandas, on made-up rows with missing and odd names."""

import pandas as pd
import pytest

from credence.operators.encode import fit_one_hot, rollup_categories


def test_category_statistics_equal_those_of_dummies(spark):
    values = ["a", "a", None, "", "b:1", "it's", "a"]
    rows = [(i % 4 or None, values[i % 7], values[(i * i) % 5]) for i in range(60)] + [(9, "a", None)]
    df = spark.createDataFrame(rows, "k int, c1 string, `c 2` string")
    got = {(r["k"], r["feature"], r["stat"]): r["value"]
           for r in rollup_categories(df, "k", fit_one_hot(df, ["c1", "c 2"]), "P_").collect()}
    frame = pd.DataFrame([(k or 0, *rest) for k, *rest in rows], columns=["k", "c1", "c 2"])
    dummies = pd.get_dummies(frame[["c1", "c 2"]], dummy_na=True, dtype=float)
    wanted = {}
    for key, part in dummies.groupby(frame["k"]):
        for stat, row in part.agg(["min", "max", "mean", "var", "sum"]).iterrows():
            for name, value in row.items():
                wanted[key or None, f"P_{name}", stat.upper()] = None if pd.isna(value) else value
    assert got.keys() == wanted.keys()
    assert all(got[cell] == pytest.approx(value) for cell, value in wanted.items())
