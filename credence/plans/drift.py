"""Applicant columns as distributions: value shares, and drift between two populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.sql import ident, inline_of, literal, named_struct
from credence.operators import binning
from credence.operators.clean import string_columns
from credence.plans.scoring import KEY, LABEL, feature_columns
from credence.sources.tables import read_table

#: Smaller shares count as this, so that empty bins have a finite logarithm.
SMALLEST_SHARE = 0.0001


def value_counts(rows: DataFrame, columns, ids=()) -> DataFrame:
    """How often each value of each column occurs: column_name, value (as text), n.

    A null value has a row too.  Counts are added up within tasks first.
    """
    # Adding 0 turns -0.0 into 0.0, which is the same number.
    texts = set(string_columns(rows))
    cells = inline_of(named_struct({"column_name": literal(c), "value": ident(c) if c in texts else
                                    f"CAST({ident(c)} + 0 AS STRING)"}) for c in columns)
    return rows.selectExpr(*map(ident, ids), cells).groupBy(*ids, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def value_share_selection(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Variance of the value shares of each applicant column, of whatever type.

    Columns above ``threshold`` are kept.  Those with a single value, or with
    values that are all equally common, go.
    """
    train = read_table(spark, base_dir, "application_train")
    counts = value_counts(train, [c for c in train.columns if c not in (KEY, LABEL)])
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    shares = counts.groupBy("column_name").agg(
        F.count(known).alias("distinct_values"), (F.var_samp(known) / F.pow(F.sum(known), 2)).alias("share_variance"))
    return shares.withColumn("kept", F.coalesce(F.col("share_variance") > threshold, F.lit(False)).cast("int"))


def stability_index(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Population stability index per feature from counts (feature, bin, t, s) in two populations."""
    def share(count: str, total: str):
        return F.greatest(F.coalesce(count, F.lit(0)) / F.col(total), F.lit(SMALLEST_SHARE))

    t, s = share("t", "all_t"), share("s", "all_s")
    return (counts.crossJoin(F.broadcast(totals)).groupBy("feature").agg(F.sum((s - t) * F.log(s / t)).alias("psi")))


def applicant_drift_report(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """How far the applicants to be scored have drifted from the labelled ones.

    Numbers are compared over the quantile bins of the labelled applicants, the
    outer ones open, and texts by value.  Missing values are a bin of their own.
    """
    train, test = (read_table(spark, base_dir, f"application_{name}") for name in ("train", "test"))
    numbers, texts = feature_columns(train)
    both = train.drop(LABEL).withColumn("new", F.lit(0)).unionByName(test.withColumn("new", F.lit(1)))
    values = value_counts(both, [*numbers, *texts], ids=["new"]).withColumnRenamed("column_name", "feature")
    pivot = values.groupBy("feature", "value").agg(F.sum(F.when(F.col("new") == 0, F.col("n"))).alias("t"),
                                                   F.sum(F.when(F.col("new") == 1, F.col("n"))).alias("s"))
    edges = binning.quantile_edges(binning.long_numeric(train, numbers), q)
    inner = F.when(F.size("edges") > 2, F.slice("edges", 2, F.size("edges") - 2))
    below = F.coalesce(F.size(F.filter(inner, lambda edge: edge < F.col("value").cast("double"))), F.lit(0))
    text = F.col("feature").isin(texts)
    bins = (pivot.join(F.broadcast(edges), "feature", "left")
            .withColumn("bin", F.when(text | F.col("value").isNull(), F.col("value")).otherwise(below.cast("string"))))
    counts = bins.groupBy("feature", "bin").agg(
        F.sum("t").alias("t"), F.sum("s").alias("s"),
        F.count_if(F.col("value").isNotNull() & F.col("t").isNull()).alias("new_values"))
    totals = both.agg(F.count_if(F.col("new") == 0).alias("all_t"), F.count_if(F.col("new") == 1).alias("all_s"))
    missing = counts.crossJoin(F.broadcast(totals)).groupBy("feature").agg(
        *(F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(side) / F.col(f"all_{side}"))), F.lit(0.0)).alias(name)
          for side, name in (("t", "train_missing"), ("s", "test_missing"))),
        F.sum("new_values").alias("new_values"))
    return stability_index(counts, totals).join(missing, "feature")
