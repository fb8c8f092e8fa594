"""Instalment payment history: per-payment-row features in due order, loan
summaries and applicant rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence.functions.columns import flag, safe_ratio
from credence.operators.aggregate import first_value, last_value, rollup_cells, rollup_rows, statistic_cells
from credence.operators.clean import mask_days, null_infinite, numeric_columns
from credence.operators.group_statistics import Statistic
from credence.operators.windows import change_from_previous, running_total, trailing_mean
from credence.session import stored_wide
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"

# Total order of a loan's payment rows: due day, instalment number, then the
# payment itself; rows equal in all of these are interchangeable.
def due_order():
    return [F.col("DAYS_INSTALMENT").asc(), F.col("NUM_INSTALMENT_NUMBER").asc(),
            F.col("DAYS_ENTRY_PAYMENT").asc_nulls_last(), F.col("AMT_PAYMENT").asc_nulls_last(),
            F.col("NUM_INSTALMENT_VERSION").asc(), F.col("AMT_INSTALMENT").asc()]

ROW_FEATURES = ["TIMING_DIFF", "PAYMENT_DIFF", "PAYMENT_RATIO", "DUE_FLAG", "VERSION_CHANGE",
                "PAYMENT_REGULARITY", "MOVING_AVG_PAYMENT", "TOTAL_PAID_SO_FAR"]
JOB_FEATURES = ["DPD_DIFF", "DPD_RATIO", "MOVING_AVG_INSTALMENT", "TOTAL_INSTALMENT_SO_FAR"]
LOAN_FEATURES = ["PAYMENT_VOLATILITY", "INSTALMENT_VOLATILITY", "INSTALLMENT_COUNT",
                 "INSTALLMENT_FIRST_DUE_DIFF", "INSTALLMENT_LAST_DUE_DIFF", "DUE_DIFF_MEAN",
                 "DUE_DIFF_MAX", "DUE_DIFF_MIN", "DUE_DIFF_VAR"]


def load_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "installments_payments")


def due_window() -> Window:
    return Window.partitionBy(LOAN).orderBy(*due_order())


def derive_row_features(df: DataFrame, full: bool = False) -> DataFrame:
    """Timing and amount differences plus lag, trailing-mean and
    running-total features within each loan.  ``full`` adds the remaining
    job features (instalment-side windows and the paid-to-due day ratio)."""
    c = F.col
    w = due_window()
    new = {
        "TIMING_DIFF": c("DAYS_ENTRY_PAYMENT") - c("DAYS_INSTALMENT"),
        "PAYMENT_DIFF": c("AMT_INSTALMENT") - c("AMT_PAYMENT"),
        "PAYMENT_RATIO": safe_ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
        "DUE_FLAG": flag(c("DAYS_ENTRY_PAYMENT") > c("DAYS_INSTALMENT")),
        "VERSION_CHANGE": change_from_previous("NUM_INSTALMENT_VERSION", w),
        "PAYMENT_REGULARITY": change_from_previous("DAYS_ENTRY_PAYMENT", w),
        "MOVING_AVG_PAYMENT": trailing_mean("AMT_PAYMENT", w, 3, fill=0.0),
        "TOTAL_PAID_SO_FAR": running_total("AMT_PAYMENT", w, fill=0.0),
    }
    if full:
        new.update({
            "DPD_DIFF": c("DAYS_ENTRY_PAYMENT") - c("DAYS_INSTALMENT"),
            "DPD_RATIO": safe_ratio("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT"),
            "MOVING_AVG_INSTALMENT": trailing_mean("AMT_INSTALMENT", w, 3, fill=0.0),
            "TOTAL_INSTALMENT_SO_FAR": running_total("AMT_INSTALMENT", w, fill=0.0),
        })
    return df.withColumns(new)


def installment_row_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment row, in due order within each loan."""
    df = derive_row_features(load_installments(spark, base_dir))
    return df.select(LOAN, KEY, "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
                     "AMT_PAYMENT", "NUM_INSTALMENT_VERSION", "AMT_INSTALMENT", *ROW_FEATURES)


_ORDER_KEYS = ["DAYS_INSTALMENT", "NUM_INSTALMENT_NUMBER", "DAYS_ENTRY_PAYMENT"]


def loan_due_aggregates(over=None) -> dict:
    """Loan-level payment statistics as aggregate expressions; with a window
    ``over`` every aggregate is evaluated over that window instead, so the
    same definitions serve a grouped aggregate and a loan window."""
    c = F.col
    w = (lambda e: e.over(over)) if over is not None else (lambda e: e)
    dep, di = c("DAYS_ENTRY_PAYMENT"), c("DAYS_INSTALMENT")
    return {
        "PAYMENT_VOLATILITY": F.coalesce(w(F.stddev_samp("AMT_PAYMENT")), F.lit(0.0)),
        "INSTALMENT_VOLATILITY": F.coalesce(w(F.stddev_samp("AMT_INSTALMENT")), F.lit(0.0)),
        "INSTALLMENT_COUNT": w(F.count(F.lit(1))),
        "INSTALLMENT_FIRST_DUE_DIFF": w(first_value("DAYS_ENTRY_PAYMENT", _ORDER_KEYS))
                                      - w(first_value("DAYS_INSTALMENT", _ORDER_KEYS)),
        "INSTALLMENT_LAST_DUE_DIFF": w(last_value("DAYS_ENTRY_PAYMENT", _ORDER_KEYS))
                                     - w(last_value("DAYS_INSTALMENT", _ORDER_KEYS)),
        "DUE_DIFF_MEAN": w(F.avg(dep)) - w(F.avg(di)),
        "DUE_DIFF_MAX": w(F.max(dep)) - w(F.max(di)),
        "DUE_DIFF_MIN": w(F.min(dep)) - w(F.min(di)),
        "DUE_DIFF_VAR": w(F.var_samp(dep)) - w(F.var_samp(di)),
    }


def installment_loan_due_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: payment and due-amount volatility, instalment count and
    differences of paid versus due day statistics."""
    df = load_installments(spark, base_dir)
    aggs = [F.min(KEY).alias(KEY)] + [e.alias(n) for n, e in loan_due_aggregates().items()]
    return df.groupBy(LOAN).agg(*aggs)


def rows_with_loan_summary(df: DataFrame, full: bool = False) -> DataFrame:
    """Row features with the loan summary on every row.

    The summary is computed over the same loan partitioning as the ordered
    windows (an unordered frame), so attaching it needs no extra shuffle or
    join.
    """
    rows = derive_row_features(df, full=full)
    return rows.withColumns(loan_due_aggregates(over=Window.partitionBy(LOAN)))


def installment_cells(spark: SparkSession, base_dir: str, full: bool = False):
    """Applicants with all statistics of their payments in one array, and what
    each place holds.  ``full`` adds the features that only the feature job
    uses."""
    raw = load_installments(spark, base_dir)
    df = rows_with_loan_summary(raw, full)
    keep = numeric_columns(raw) + ROW_FEATURES + LOAN_FEATURES + (JOB_FEATURES if full else [])
    df = df.select(*keep)
    df = null_infinite(mask_days(df))
    cells = statistic_cells(numeric_columns(df, exclude=(LOAN, KEY))) + [("INSTALL_COUNT", "SIZE", Statistic("SIZE"))]
    return rollup_cells(df, KEY, cells, rows=raw), cells


def installment_applicant_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant in long form: five statistics of every payment-row and
    loan-level feature after nulling day values at or above zero, plus the
    applicant's payment row count."""
    packed, cells = installment_cells(spark, base_dir)
    return rollup_rows(stored_wide(packed, "installment-rollup"), KEY, cells)


def installment_global_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-wide counts of payments entered on a positive day and of rows
    with instalment version above 1, placed on every payment row."""
    df = load_installments(spark, base_dir)
    counts = df.agg(F.count_if(F.col("DAYS_ENTRY_PAYMENT") > 0).alias("DELAYED_PAYMENT_COUNT"),
                    F.count_if(F.col("NUM_INSTALMENT_VERSION") > 1)
                     .alias("VERSION_PAYMENT_INTERACTION"))
    return df.select(LOAN, KEY).crossJoin(F.broadcast(counts))
