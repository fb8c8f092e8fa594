"""Reports and models over the applicant table against pandas and NumPy."""

import os

import numpy as np
import pandas as pd
import pytest

from credence.plans import  panel, profiling, scoring
from credence.session import remove_stored, stored
from credence.sources.schemas import RAW_TABLES

KEY, LABEL = "SK_ID_CURR", "TARGET"


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _numbers(frame):
    return [c for c in frame.select_dtypes("number") if c not in (KEY, LABEL)]


def test_column_profile_counts_nulls_and_infinities(spark, odd_dir):
    got = profiling.column_profile(spark, odd_dir).toPandas().set_index(["table_name", "column_name"])
    cells = 0
    for table in RAW_TABLES:
        frame = _read(odd_dir, table)
        for column in frame:
            row = got.loc[(table, column)]
            number = pd.api.types.is_float_dtype(frame[column])
            assert (row["rows"], row["nulls"], row["non_null"], row["infinite"]) == (
                len(frame), frame[column].isna().sum(), frame[column].notna().sum(),
                np.isinf(frame[column]).sum() if number else 0), (table, column)
            cells += 1
    assert cells == len(got)


def test_narrowed_types_strictly_contain_the_values(spark, odd_dir):
    limits = {"tinyint": np.int8, "smallint": np.int16, "int": np.int32, "bigint": np.int64}
    for row in profiling.schema_narrowing(spark, odd_dir).toLocalIterator():
        values = _read(odd_dir, row["table_name"])[row["column_name"]].dropna()
        if not len(values):
            assert row["narrow_type"] == row["input_type"]
            continue
        assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
        if row["input_type"] in ("float", "double"):
            top = float(np.finfo(np.float32).max)
            wanted = "float" if -top < values.min() and values.max() < top else "double"
        else:
            wanted = next(name for name, kind in limits.items()
                          if np.iinfo(kind).min < values.min() and values.max() < np.iinfo(kind).max)
        assert row["narrow_type"] == wanted, row


def test_scores_of_new_applicants_come_from_the_training_fit(spark, sf01):
    train, test = _read(sf01, "application_train"), _read(sf01, "application_test")
    got = scoring.woe_score_apply(spark, sf01).toPandas().pivot(index=KEY, columns="feature", values="score")
    both = pd.concat([train, test]).set_index(KEY)
    assert len(got) == len(both)
    labelled = train[train[LABEL].notna()]
    rate = labelled[LABEL].mean()

    def score(events, rows):
        return np.log((events + 1e-10) / (max(rows, 1) + 1e-10) / ((rate + 0.5) / (1 - rate)))

    for name in ("AMT_CREDIT", "EXT_SOURCE_1", "NAME_EDUCATION_TYPE"):
        if name.startswith("NAME"):
            fitted, values = labelled[name].fillna("Missing"), both[name].fillna("Missing")
        else:
            fill = labelled[name].max() + 1
            edges = np.unique(np.quantile(labelled[name].fillna(fill), np.linspace(0, 1, 11)))
            fitted, values = (pd.cut(part[name].fillna(fill), edges, include_lowest=True, labels=False)
                              for part in (labelled, both))
        table = {level: score(part.sum(), len(part)) for level, part in labelled[LABEL].groupby(fitted)}
        wanted = values.map(table).reindex(got.index)
        assert np.allclose(got[name].astype(float), wanted.astype(float), rtol=1e-9, equal_nan=True), name


def test_merged_bins_have_monotone_rates_and_lose_no_row(spark, sf01):
    frame = _read(sf01, "application_train")
    frame = frame[frame[LABEL].notna()]
    runs = scoring.monotone_quantile_bins(spark, sf01).toPandas().sort_values(["feature", "run_index"])
    for name, part in runs.groupby("feature"):
        steps = np.diff(part["rate"])
        assert (steps > 0).all() if part["direction"].iloc[0] == "increasing" else (steps < 0).all()
        present = frame[frame[name].notna()]
        assert part["rows"].sum() == len(present) and part["events"].sum() == present[LABEL].sum(), name
        for run in part.itertuples():
            low = present[name] >= run.lower if run.run_index == 0 else present[name] > run.lower
            assert (low & (present[name] <= run.upper)).sum() == run.rows


def test_stored_tables_are_removed_and_others_stay(spark, tmp_path):
    remove_stored(spark)
    spark.range(3).write.parquet(str(tmp_path / "own"))
    table = stored(spark.range(5), "numbers")
    assert table.count() == 5
    folder = table.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    assert remove_stored(spark) == 1 and not os.path.exists("/" + folder.lstrip("/"))
    assert remove_stored(spark) == 0 and spark.read.parquet(str(tmp_path / "own")).count() == 3


def test_longer_histories_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(panel, "TASK_ROWS", 100)
    rows = spark.range(4000).selectExpr("id % 1000 AS SK_ID_PREV", "CAST(id % 2 AS INT) AS MONTHS_BALANCE")
    found = panel.distinct_months(rows, "SK_ID_PREV")
    assert found.count() == 1000 and found.rdd.getNumPartitions() == 40
