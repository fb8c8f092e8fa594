"""Operator checks against brute force and pandas on small built rows."""

import itertools
import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from credence.functions.columns import ieee_ratio, row_std, safe_ratio
from credence.operators.ranking import running_sums
from credence.plans.installments import derive_row_features
from credence.plans.pos_cash import snapshots
from credence.streaming.feeds import run_pos_latest


def test_ratio_and_row_functions(spark):
    rows = [(1.0, 0.0, None), (-2.0, 0.0, 1.0), (0.0, 0.0, 2.0), (None, 1.0, 3.0), (6.0, 3.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = df.select(safe_ratio("a", "b").alias("s"), ieee_ratio("a", "b").alias("i"),
                    row_std(["a", "b", "c"]).alias("sd")).collect()
    assert [r["s"] for r in out] == [None, None, None, None, 2.0]
    assert [r["i"] for r in out] == [float("inf"), float("-inf"), None, None, 2.0]
    expect = [pd.Series(r, dtype=float).std() for r in rows]
    for got, want in zip([r["sd"] for r in out], expect):
        assert (got is None and math.isnan(want)) or math.isclose(got, want)


def test_running_sums_match_pandas_with_a_hot_group(spark):
    # Made-up rows: group 0 holds most rows, values repeat across groups.
    rng = np.random.default_rng(11)
    g = np.where(rng.random(3000) < 0.7, 0, rng.integers(1, 6, 3000))
    pdf = pd.DataFrame({"g": g, "o": rng.permutation(3000), "v": rng.integers(0, 5, 3000)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = running_sums(df, ["g"], ["o"], ["v"], buckets=16).toPandas().sort_values(["g", "o"])
    exp = pdf.sort_values(["g", "o"]).copy()
    exp["v_before"] = exp.groupby("g")["v"].cumsum() - exp["v"]
    assert got["v_before"].tolist() == exp["v_before"].tolist()


def test_payment_windows_do_not_depend_on_partitioning(spark):
    # Made-up payment rows with ties, nulls and a repeated row.
    rows = [(1, 10, 1.0, 1, -100.0, -101.0, 50.0, 50.0), (1, 10, 1.0, 1, -100.0, -101.0, 50.0, 50.0),
            (1, 10, 1.0, 2, -70.0, None, 50.0, None), (1, 10, 2.0, 3, -40.0, -35.0, 60.0, 20.0),
            (1, 10, 2.0, 3, -40.0, -30.0, 60.0, 40.0), (2, 10, 0.0, 1, -20.0, -25.0, 0.0, 10.0)]
    schema = ("SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
              "NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
              "AMT_INSTALMENT double, AMT_PAYMENT double")
    df = spark.createDataFrame(rows, schema)
    key = ["SK_ID_PREV", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT"]
    a = derive_row_features(df).toPandas().sort_values(key, na_position="last").reset_index(drop=True)
    b = derive_row_features(df.repartition(5)).toPandas().sort_values(key, na_position="last") \
        .reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    loan1 = a[a.SK_ID_PREV == 1]
    assert loan1["TOTAL_PAID_SO_FAR"].tolist() == [50.0, 100.0, 0.0, 120.0, 160.0]
    # Every 3-row window of loan 1 holds the missing payment or a first row.
    assert loan1["MOVING_AVG_PAYMENT"].tolist() == [0.0, 0.0, 0.0, 0.0, 0.0]


def test_pos_stream_survives_restarts(spark):
    # Made-up monthly rows; the third file brings a late older month, a
    # newer month and a repeated row.
    schema = ("SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
              "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int")
    files = [
        [(1, 100, -3, 12.0, 9.0, "Active", 0, 0), (2, 100, -1, 6.0, None, "Active", 3, 0)],
        [(1, 100, -2, 12.0, None, "Active", 5, 1), (3, 200, -5, None, None, None, 0, 0)],
        [(1, 100, -4, 24.0, 20.0, "Signed", 9, 9), (2, 100, 0, 6.0, 0.0, "Completed", 0, 0),
         (3, 200, -5, None, None, None, 0, 0)],
    ]
    src = tempfile.mkdtemp(prefix="pos-src-")
    work = tempfile.mkdtemp(prefix="pos-work-")
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    source = os.path.join(src, "*")
    run_pos_latest(spark, source, work)
    spark.createDataFrame(files[2], schema).coalesce(1).write.parquet(os.path.join(src, "part2"))
    got = run_pos_latest(spark, source, work)
    again = run_pos_latest(spark, source, work)
    everything = spark.createDataFrame([r for f in files for r in f], schema)
    want = snapshots(everything)
    cols = want.columns
    norm = lambda d: sorted(tuple(r) for r in d.select(*cols).collect())
    assert norm(got) == norm(want) == norm(again)
