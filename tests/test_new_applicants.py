"""Saved preparation, trend bins, CSV files, settlement and skewed windows."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from credence.operators import ranking
from credence.operators.trend_binning import TRENDS, best_runs, iv_part
from credence.plans import bureau, trends
from credence.sources import csv_files
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.tables import SchemaMismatch
from credence.streaming import feeds
from tests.compare import assert_frames_match


def shape(rates):
    steps = [b > a if a != b else None for a, b in itertools.pairwise(rates)]
    if None in steps or not steps:
        return None
    turns = [key for key, _ in itertools.groupby(steps)]
    return {(True,): "ascending", (False,): "descending", (True, False): "peak", (False, True): "valley"}.get(tuple(turns))


def exhaustive(counts, totals):
    found = dict.fromkeys(TRENDS)
    for cuts in itertools.product([0, 1], repeat=len(counts) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(counts)]
        runs = [tuple(map(sum, zip(*counts[a:b]))) for a, b in itertools.pairwise(edges)]
        if all(e and g for e, g in runs):
            trend = shape([e / g for e, g in runs])
            if trend:
                value = sum(iv_part(e, g, *totals) for e, g in runs)
                found[trend] = max(value, found[trend] if found[trend] is not None else value)
    return found


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_an_exhaustive_search(seed):
    draw = random.Random(seed)
    counts = [(draw.choice([0, 1, 1, 2, 5]), draw.choice([0, 3, 6, 6, 20])) for _ in range(draw.randint(1, 10))]
    totals = (sum(e for e, _ in counts) + 3, sum(g for _, g in counts) + 9)
    found = {trend: best and best[0] for trend, best in best_runs(counts, totals).items()}
    assert found == pytest.approx(exhaustive(counts, totals)), counts


def test_trend_bins_hold_every_row_once(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=600)
    label = (draw.random(600) < 0.2 + 0.5 * (np.abs(x) < 0.5)).astype(int)
    gaps = [None if i % 7 == 0 else float(v) for i, v in enumerate(x)]
    rows = spark.createDataFrame([(i, int(t), v, 1.0, None) for i, (t, v) in enumerate(zip(label, gaps))],
                                 "SK_ID_CURR long, TARGET int, x double, constant double, empty double")
    fitted = {(r["feature"], r["trend"]): r for r in trends.fit_trend_bins(rows).collect()}
    assert len(fitted) == 12 and fitted["x", "peak"]["chosen"] == 1
    assert all(fitted[name, trend]["iv"] is None for name in ("constant", "empty") for trend in TRENDS)
    bins = fitted["x", "peak"]["bins"]
    assert sum(b["events"] + b["non_events"] for b in bins) == 600
    assert [b["lower"] for b in bins[1:-1]] == [b["upper"] for b in bins[:-2]] and bins[-1]["lower"] is None
    good, bad = (label == 0).sum(), label.sum()
    assert fitted["x", "peak"]["iv"] == pytest.approx(sum(iv_part(b["events"], b["non_events"], bad, good) for b in bins))


def test_csv_gives_every_value_back(spark, tmp_path):
    # Made-up texts that a careless reader would change.
    texts = ["NA", "null", "nan", " two  spaces ", 'a "quoted", comma', "line\nbreak", "carriage\r\nreturn", "back\\slash\\",
             '\\"', "ümläut", "#no comment", "'", "0012", "", None, "-", '"']
    schema = TABLE_SCHEMAS["application_train"]
    numbers = [0.1, 1e-300, -0.0, 1 / 3, 123456789.123456789, float("nan"), None]
    rows = []
    for i, text in enumerate(texts):
        rows.append(tuple(i if f.name == "SK_ID_CURR" else text if f.dataType.simpleString() == "string"
                          else numbers[i % 7] if f.dataType.simpleString() == "double" else -i for f in schema))
    frame = spark.createDataFrame(rows, schema)
    path = os.fspath(tmp_path / "train")
    numbered = frame.select(F.monotonically_increasing_id(), F.lit("more").alias("extra"), *reversed(frame.columns))
    csv_files.write_csv_table(numbered.toDF("", "extra", *reversed(frame.columns)).coalesce(2), path)
    loaded = csv_files.read_csv_table(spark, path, "application_train")
    assert set(loaded.columns) == {*frame.columns, "extra"}
    found = sorted(loaded.select(*frame.columns).collect(), key=lambda r: r["SK_ID_CURR"])
    wanted = [tuple(None if v == "" or v != v else v for v in row) for row in rows]
    assert list(map(tuple, found)) == wanted
    csv_files.write_csv_table(frame.drop("AMT_CREDIT"), os.fspath(tmp_path / "short"))
    with pytest.raises(SchemaMismatch, match="AMT_CREDIT"):
        csv_files.read_csv_table(spark, os.fspath(tmp_path / "short"), "application_train")


def test_settlement_survives_restarts_and_late_receipts(spark, tmp_path):
    schedule = spark.createDataFrame(
        [(n, 1, 1, n, 10, due) for n, due in enumerate([100, 100, 0, 50, 0])], TABLE_SCHEMAS["instalment_schedule"])
    parts = [[(1, 0, 12, 60), (2, 0, 15, 40), (2, 0, 15, 40), (3, 1, 9, 99), (4, 2, 11, 0), (5, 77, 1, 5), (6, None, 1, 5)],
             [(1, 0, 12, 60), (7, 0, 11, 40), (5, 77, 1, 5)], [(8, 0, 13, 1), (9, 1, 8, 1), (9, 1, 8, 1)]]
    source, work = os.fspath(tmp_path / "receipts"), os.fspath(tmp_path / "work")
    for part in parts:
        spark.createDataFrame(part, TABLE_SCHEMAS["payment_receipts"]).coalesce(1).write.mode("append").parquet(source)
        found = feeds.run_settlement(spark, source, schedule, work)
        if part is parts[0]:
            assert {r["INSTALMENT_ID"]: r["settled_day"] for r in found.collect()}[0] == 15
    rows = {r["INSTALMENT_ID"]: (r["receipts"], r["paid_cents"], r["settled_day"], r["days_late"]) for r in found.collect()}
    assert rows == {0: (4, 141, 12, 2), 1: (2, 100, 9, -1), 2: (1, 0, 11, 1), 3: (0, 0, None, None), 4: (0, 0, None, None)}
    assert sorted(r["PAYMENT_ID"] for r in spark.read.parquet(f"{work}/unmatched").collect()) == [5, 6]


def test_credits_of_one_day_are_split(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SMALL_GROUP", 20)
    draw = np.random.default_rng(7)
    frame = pd.DataFrame({"CREDIT_ID": draw.permutation(3000), "SK_ID_CURR": np.where(np.arange(3000) % 3, 1, np.arange(3000) % 50)})
    frame["DAYS_CREDIT"] = np.where(draw.random(3000) < 0.6, -5, -draw.integers(1, 30, 3000))
    rows = spark.createDataFrame(frame)
    cut = ranking.add_tie_bucket(rows, ["SK_ID_CURR"], ["DAYS_CREDIT", "CREDIT_ID"], 64)
    largest = cut.groupBy("SK_ID_CURR", "__bucket").count().agg(F.max("count")).first()[0]
    assert largest < 100
    found = bureau.trailing_credit_mean(rows, 12, "CREDIT_ID", split_ties=True).toPandas()
    frame = frame.sort_values(["DAYS_CREDIT", "CREDIT_ID"])
    frame["BUREAU_AVG_LOAN_12M"] = frame.groupby("SK_ID_CURR")["DAYS_CREDIT"].transform(lambda d: d.rolling(12).mean())
    assert_frames_match(found, frame[["CREDIT_ID", "BUREAU_AVG_LOAN_12M"]], keys=["CREDIT_ID"])
