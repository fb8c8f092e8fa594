"""Audits and distribution profiles of the raw tables and of the latest
point-of-sale snapshots, as the tables behind exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import profile
from credence.operators.clean import narrowing_plan, numeric_columns, string_columns
from credence.operators.quantiles import exact_quantiles
from credence.plans.pos_cash import load_pos, snapshot_flags, snapshots
from credence.session import stored
from credence.sources.schemas import RAW_TABLES
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
IDS = ("SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and column: type, non-null, null and infinite counts."""
    return profile.union_all([profile.column_profile(read_table(spark, base_dir, t), t)
                              for t in RAW_TABLES])


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows, distinct rows and extra copies."""
    return profile.union_all([profile.duplicate_rows(read_table(spark, base_dir, t), t)
                              for t in RAW_TABLES])


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of every numeric
    point-of-sale column (ids included)."""
    pos = load_pos(spark, base_dir)
    return profile.describe(pos, numeric_columns(pos))


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of each string value of the point-of-sale table,
    and the class balance of the label."""
    pos = load_pos(spark, base_dir)
    train = read_table(spark, base_dir, "application_train", ["TARGET"])
    return profile.value_frequencies(pos, "pos_cash_balance", string_columns(pos)).unionByName(
        profile.value_frequencies(train, "application_train", ["TARGET"]))


def equal_width_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    pos = load_pos(spark, base_dir)
    return profile.equal_width_histogram(pos, numeric_columns(pos, exclude=IDS), bins=20)


def labelled_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest point-of-sale snapshots of labelled applicants, with TARGET."""
    labels = (read_table(spark, base_dir, "application_train", [KEY, "TARGET"])
              .where(F.col("TARGET").isNotNull()))
    return snapshots(load_pos(spark, base_dir)).join(labels, KEY)


def _snapshot_long(snap: DataFrame, columns) -> DataFrame:
    return profile.unpivot_values(snap, columns, ids=["TARGET"]).where(F.col("x").isNotNull())


def box_stats_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = labelled_snapshots(spark, base_dir)
    cols = numeric_columns(snap, exclude=IDS + ("TARGET",))
    return profile.box_stats(_snapshot_long(snap, cols), ["column_name", "TARGET"]).select(
        "column_name", "TARGET", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"))


def varying_columns(snap: DataFrame, columns, threshold: float = 0.1) -> list[str]:
    """Snapshot columns whose sample variance exceeds the threshold (one
    aggregate; only the per-column variances reach the driver)."""
    row = snap.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] is not None and row[c] > threshold]


def density_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = labelled_snapshots(spark, base_dir)
    cols = varying_columns(snap, numeric_columns(snap, exclude=IDS + ("TARGET",)))
    return profile.kernel_density(_snapshot_long(snap, cols), ["column_name", "TARGET"], points=200)


def category_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = labelled_snapshots(spark, base_dir)
    return snap.groupBy("NAME_CONTRACT_STATUS", "TARGET").agg(F.count(F.lit(1)).alias("loans"))


def flag_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans by their applicant's count of completed, overdue, past-due and
    past-tolerance loans.

    Each applicant contributes all of its loans to the bucket of its count,
    so a per-applicant aggregate replaces joining counts back to loans.
    """
    snap = snapshot_flags(snapshots(load_pos(spark, base_dir)))
    per_app = snap.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("COMPLETED_FLAG").alias("COMPLETED"), F.sum("OVERDUE_FLAG").alias("OVERDUE"),
        F.sum("DPD_FLAG").alias("DPD"), F.sum("DPD_DEF_FLAG").alias("DPD_DEF"))
    measures = ["COMPLETED", "OVERDUE", "DPD", "DPD_DEF"]
    long = per_app.select("n_loans", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("count_value"))
        for m in measures])))
    return long.groupBy("measure", "count_value").agg(F.sum("n_loans").cast("long").alias("loans"))


def winsorize_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clip each varying snapshot column of labelled applicants to its 1st
    and 99th percentiles; nulls stay null."""
    snap = labelled_snapshots(spark, base_dir)
    cols = varying_columns(snap, numeric_columns(snap, exclude=IDS + ("TARGET",)))
    long = profile.unpivot_values(stored(snap, "snapshots"), cols, ids=["SK_ID_PREV"])
    bounds = exact_quantiles(long, ["column_name"], [0.01, 0.99], name="b")
    # One row per clipped column: bounded by the schema.
    out = long.join(F.broadcast(bounds), "column_name")
    return out.select("SK_ID_PREV", "column_name",
                      profile.clip(F.col("x"), F.col("b")[0], F.col("b")[1]).alias("value"))


NARROWING_TABLES = ["application_train", "bureau", "previous_application", "pos_cash_balance",
                    "installments_payments", "credit_card_balance"]


def schema_narrowing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest integer or float type holding each numeric column."""
    return profile.union_all([narrowing_plan(read_table(spark, base_dir, t), t)
                              for t in NARROWING_TABLES])


DUMMY_TABLES = ["application_train", "application_test", "previous_application", "bureau"]


def dummy_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot column names each string value produces, before and after
    removing characters that feature names may not carry, with clashes
    (equal ignoring case within a table) flagged."""
    parts = []
    for t in DUMMY_TABLES:
        df = read_table(spark, base_dir, t)
        cols = string_columns(df)
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("source_column"), F.col(c).alias("value")) for c in cols])))
        vals = long.where(F.col("value").isNotNull()).distinct()
        nulls = spark.createDataFrame([(c, None) for c in cols], "source_column string, value string")
        parts.append(vals.unionByName(nulls).withColumn("table_name", F.lit(t)))
    names = profile.union_all(parts)
    raw = F.when(F.col("value").isNull(), F.concat(F.col("source_column"), F.lit("_nan"))) \
           .otherwise(F.concat(F.col("source_column"), F.lit("_"), F.col("value")))
    names = names.withColumn("raw_name", raw)
    names = names.withColumn("clean_name", F.regexp_replace("raw_name", r"""[{}\[\]:,"']""", ""))
    names = names.withColumn("__low", F.lower("clean_name"))
    lowered = names.groupBy("table_name", "__low").agg(F.count(F.lit(1)).alias("__n"))
    out = names.join(lowered, ["table_name", "__low"])
    return out.select("table_name", "source_column", "value", "raw_name", "clean_name",
                      (F.col("__n") > 1).cast("int").alias("clash"))


def _installment_numbers(spark, base_dir):
    df = read_table(spark, base_dir, "installments_payments")
    return df, numeric_columns(df, exclude=IDS)


def approx_quantile_bin_edges(spark: SparkSession, base_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Decile edges of each numeric payment column from mergeable quantile
    sketches; the sketch accuracy is set so the rank error stays well inside
    ``rank_error`` times the count."""
    df, cols = _installment_numbers(spark, base_dir)
    accuracy = int(10 / rank_error)
    long = profile.unpivot_values(df, cols).where(F.col("x").isNotNull())
    probs = [k / 10 for k in range(1, 10)]
    q = long.groupBy("column_name").agg(F.percentile_approx("x", probs, accuracy).alias("e"))
    return q.select("column_name", F.posexplode("e").alias("k", "edge")) \
            .select("column_name", (F.col("k") + 1).cast("int").alias("k"), F.col("edge").cast("double"))


def approx_describe_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count, mean, deviation, min and max with sketch quartiles, for
    the largest table."""
    df, cols = _installment_numbers(spark, base_dir)
    return profile.describe(df, cols, exact=False, accuracy=10000)


def approx_distinct_categories(spark: SparkSession, base_dir: str, small: int = 100,
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values per column of
    earlier applications.

    Values are unpivoted to (column, value) so each column keeps one sketch
    per group; columns whose estimate is near or below ``small`` are counted
    exactly in a second job, cheap because their distinct sets are small.
    """
    df = read_table(spark, base_dir, "previous_application")
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns]))).where(F.col("value").isNotNull())
    est = {r["column_name"]: r["n"] for r in
           long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n")).collect()}
    near = [c for c in df.columns if est.get(c, 0) <= 2 * small]
    exact = {r["column_name"]: r["n"] for r in
             long.where(F.col("column_name").isin(near)).groupBy("column_name")
                 .agg(F.count_distinct("value").alias("n")).collect()} if near else {}
    rows = []
    for c in df.columns:
        if c in near:
            n = int(exact.get(c, 0))
            rows.append((c, n, int(n <= small)))
        else:
            rows.append((c, int(est[c]), 0))
    return spark.createDataFrame(rows, "column_name string, distinct_estimate bigint, exact_small int")
