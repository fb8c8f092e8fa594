"""Approximate statistics within their stated error, kernel density and the
skew-safe trailing mean against brute force."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from credence.plans import profiling
from credence.plans.bureau import trailing_credit_mean
from credence.sources.tables import read_table


def test_decile_edges_within_rank_error(spark, sf01):
    edges = profiling.approx_quantile_bin_edges(spark, sf01).toPandas()
    pays = read_table(spark, sf01, "installments_payments").toPandas()
    for col, grp in edges.groupby("column_name"):
        vals = np.sort(pays[col].dropna().to_numpy(dtype=float))
        n = len(vals)
        grp = grp.sort_values("k")
        assert grp["edge"].is_monotonic_increasing
        for k, e in zip(grp["k"], grp["edge"]):
            lo, hi = np.searchsorted(vals, e, "left"), np.searchsorted(vals, e, "right")
            target = k * n / 10
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, k)


def test_distinct_estimates(spark, sf01):
    got = profiling.approx_distinct_categories(spark, sf01).toPandas().set_index("column_name")
    prev = read_table(spark, sf01, "previous_application").toPandas()
    for col in prev.columns:
        exact = prev[col].dropna().nunique()
        est = got.loc[col, "distinct_estimate"]
        if exact <= 100:
            assert est == exact and got.loc[col, "exact_small"] == 1
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_density_matches_brute_force(spark, sf01):
    dens = profiling.density_by_label(spark, sf01).toPandas()
    snap = profiling.labelled_snapshots(spark, sf01).toPandas()
    col, label = dens.iloc[0]["column_name"], int(dens.iloc[0]["TARGET"])
    x = snap.loc[snap.TARGET == label, col].dropna().to_numpy(dtype=float)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    got = dens[(dens.column_name == col) & (dens.TARGET == label)].sort_values("point")
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], want, rtol=1e-9, atol=1e-15)


def test_trailing_mean_with_a_heavy_applicant(spark):
    # Made-up credits: applicant 1 holds most of them, with repeated days.
    rng = np.random.default_rng(5)
    n = 2000
    pdf = pd.DataFrame({"SK_ID_CURR": np.where(rng.random(n) < 0.6, 1, rng.integers(2, 40, n)),
                        "SK_ID_BUREAU": rng.permutation(n) + 10,
                        "DAYS_CREDIT": -rng.integers(1, 300, n)}).astype("int64")
    df = spark.createDataFrame(pdf).withColumn("DAYS_CREDIT", F.col("DAYS_CREDIT").cast("int"))
    got = trailing_credit_mean(df, 12).toPandas().set_index("SK_ID_BUREAU")["BUREAU_AVG_LOAN_12M"]
    s = pdf.sort_values(["SK_ID_CURR", "DAYS_CREDIT", "SK_ID_BUREAU"])
    want = s.groupby("SK_ID_CURR")["DAYS_CREDIT"].transform(lambda v: v.rolling(12).mean())
    want.index = s["SK_ID_BUREAU"]
    for k, v in want.items():
        g = got[k]
        assert (pd.isna(v) and pd.isna(g)) or math.isclose(g, v, rel_tol=1e-12)
