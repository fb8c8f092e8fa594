"""Bins of applicant features under rising, falling, peaked and valley-shaped event rates."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import binning
from credence.operators.trend_binning import TRENDS, best_runs, iv_part
from credence.plans.scoring import LABEL, feature_columns
from credence.session import run_folder, stored
from credence.sources.tables import read_table

BINS = "bins array<struct<lower:double,upper:double,events:long,non_events:long,woe:double>>"


def fit_trend_bins(train: DataFrame, q: int = 20) -> DataFrame:
    """feature, trend, iv, chosen and bins of each numeric feature and trend.

    Neighbouring quantile bins are joined so that the information value is the
    highest that the trend allows.  ``chosen`` marks a feature's best trend.
    Missing values count as a bin of their own, which takes no part in the
    trend and is listed last, without bounds.
    """
    labelled = train.where(F.col(LABEL).isNotNull())
    names, _ = feature_columns(train)
    long = binning.long_numeric(labelled, names, ids=[LABEL])
    edges = binning.quantile_edges(long, q)
    fine = binning.binned_counts(long, edges, LABEL)
    events, rows = labelled.agg(F.coalesce(F.sum(LABEL), F.lit(0)), F.count(LABEL)).first()
    totals = (events, rows - events)
    # One row for each feature, also where nothing is missing.
    missing = (long.groupBy("feature")
               .agg(F.count_if(F.col("x").isNull()).alias("rows"),
                    F.coalesce(F.sum(F.when(F.col("x").isNull(), F.col(LABEL))), F.lit(0)).alias("events"))
               .select("feature", F.lit(-1).alias("bin_index"), F.lit(None).cast("double").alias("lower"),
                       F.lit(None).cast("double").alias("upper"), "rows", "events"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin_index")
        fine, gap = pdf[pdf.bin_index >= 0], pdf[(pdf.bin_index < 0) & (pdf.rows > 0)]
        counts = [(int(e), int(n - e)) for e, n in zip(fine.events, fine.rows)]
        gaps = [(int(e), int(n - e)) for e, n in zip(gap.events, gap.rows)]

        def described(begin, end, lower, upper):
            e, g = (sum(column) for column in zip(*(counts + gaps)[begin:end]))
            woe = math.log(g / totals[1] / (e / totals[0])) if e and g else 0.0
            return {"lower": lower, "upper": upper, "events": e, "non_events": g, "woe": woe}

        out = []
        for trend, best in best_runs(counts, totals).items():
            bins = [described(a, b, float(fine.lower.iloc[a]), float(fine.upper.iloc[b - 1])) for a, b in best[1]] \
                if best else []
            if best and gaps:
                bins.append(described(len(counts), len(counts) + 1, None, None))
            iv = best[0] + sum(iv_part(e, g, *totals) for e, g in gaps) if best else None
            out.append((pdf.feature.iloc[0], trend, iv, bins))
        highest = max((iv for _, _, iv, _ in out if iv is not None), default=None)
        chosen = next((t for t in TRENDS for _, trend, iv, _ in out if trend == t and iv is not None and iv == highest), None)
        return pd.DataFrame([(f, t, iv, int(t == chosen), bins) for f, t, iv, bins in out],
                            columns=["feature", "trend", "iv", "chosen", "bins"])

    # A group holds a feature's quantile bins, twenty and one at most.
    return (fine.select("feature", "bin_index", "lower", "upper", "rows", "events").unionByName(missing)
            .groupBy("feature").applyInPandas(fit, f"feature string, trend string, iv double, chosen int, {BINS}"))


def peak_valley_binning(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Best information value of each feature and trend; the bins of the chosen
    trends are written to ``path``."""
    fitted = stored(fit_trend_bins(read_table(spark, base_dir, "application_train")), "trend-bins")
    (fitted.where("chosen = 1").select("feature", "trend", F.posexplode("bins").alias("bin", "b"))
     .select("feature", "trend", "bin", "b.*").write.parquet(path or run_folder(spark, "chosen-trend-bins")))
    return fitted.select("feature", "trend", "iv", "chosen")
