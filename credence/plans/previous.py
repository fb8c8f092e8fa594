"""Earlier applications at this lender: derived features, one-hot encoding
and per-applicant rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import (category_cross, days_to_years_floor, flag,
                                        missing_flag, safe_ratio)
from credence.functions.sql import literal
from credence.operators.aggregate import rollup_cells, rollup_rows, statistic_cells
from credence.operators.clean import PREVIOUS_SENTINELS, numeric_columns, null_sentinels, string_columns
from credence.operators.encode import category_cells, fit_one_hot, one_hot_long
from credence.operators.group_statistics import Statistic
from credence.session import stored_wide
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
STATUS = "NAME_CONTRACT_STATUS"
# Contract statuses whose latest occurrence becomes a feature named
# PREV_LASTEST_<status>.
STATUSES = {"Approved": "Approved", "Refused": "Refused", "Canceled": "Canceled",
            "Unused": "Unused offer"}


def load_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier applications with whole 'XNA' values nulled ('XAP' stays)."""
    df = read_table(spark, base_dir, "previous_application")
    return null_sentinels(df, PREVIOUS_SENTINELS)


def derive_previous_features(df: DataFrame) -> DataFrame:
    """The 20 per-application features."""
    c = F.col
    ratios = {
        "APP_CREDIT_PERC": ("AMT_APPLICATION", "AMT_CREDIT"),
        "APP_CREDIT_RATIO": ("AMT_APPLICATION", "AMT_CREDIT"),
        "RATIO_DOWN_PAYMENT_TO_CREDIT": ("AMT_DOWN_PAYMENT", "AMT_CREDIT"),
        "RATIO_CREDIT_TO_GOODS": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
        "RATIO_ANNUITY_TO_CREDIT": ("AMT_ANNUITY", "AMT_CREDIT"),
        "RATIO_APPLICATION_TO_CREDIT": ("AMT_APPLICATION", "AMT_CREDIT"),
        "RATIO_APPLICATION_TO_GOODS": ("AMT_APPLICATION", "AMT_GOODS_PRICE"),
        "RATIO_DOWN_PAYMENT_TO_GOODS": ("AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE"),
        "RATIO_DOWN_PAYMENT_TO_ANNUITY": ("AMT_DOWN_PAYMENT", "AMT_ANNUITY"),
        "RATIO_APPLICATION_TO_ANNUITY": ("AMT_APPLICATION", "AMT_ANNUITY"),
        "RATIO_CREDIT_TO_ANNUITY": ("AMT_CREDIT", "AMT_ANNUITY"),
        "RATIO_GOODS_TO_ANNUITY": ("AMT_GOODS_PRICE", "AMT_ANNUITY"),
        "RATIO_APPLICATION_TO_DOWN_PAYMENT": ("AMT_APPLICATION", "AMT_DOWN_PAYMENT"),
        "RATIO_CREDIT_TO_DOWN_PAYMENT": ("AMT_CREDIT", "AMT_DOWN_PAYMENT"),
    }
    new = {name: safe_ratio(a, b) for name, (a, b) in ratios.items()}
    new["ANNUITY_PAYMENT_PRODUCT"] = c("AMT_ANNUITY") * c("CNT_PAYMENT")
    new["DAYS_DECISION_YEAR"] = days_to_years_floor("DAYS_DECISION")
    new["CONTRACT_CLIENT_TYPE"] = category_cross("NAME_CONTRACT_TYPE", "NAME_CLIENT_TYPE")
    new["HIGH_DOWN_PAYMENT"] = flag(c("AMT_DOWN_PAYMENT") > 10000)
    new["MISSING_AMT_GOODS_PRICE"] = missing_flag("AMT_GOODS_PRICE")
    new["AMT_DIFF_PERCENT"] = safe_ratio(c("AMT_CREDIT") - c("AMT_APPLICATION"),
                                         "AMT_APPLICATION") * 100
    return df.withColumns(new)


def previous_derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per earlier application: ratios, decision year, contract-client cross
    and the down-payment and missing-goods flags."""
    df = derive_previous_features(load_previous(spark, base_dir))
    return df.select(LOAN, KEY, *DERIVED)


def one_hot_encode_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each string column as one 0/1 flag per observed value plus a
    missing-value flag, in long form keyed by the application id."""
    df = load_previous(spark, base_dir)
    vocab = fit_one_hot(df, string_columns(df))
    return one_hot_long(df, [LOAN], vocab)


DERIVED = ["APP_CREDIT_PERC", "RATIO_DOWN_PAYMENT_TO_CREDIT", "RATIO_CREDIT_TO_GOODS",
           "RATIO_ANNUITY_TO_CREDIT", "RATIO_CREDIT_TO_ANNUITY", "AMT_DIFF_PERCENT",
           "ANNUITY_PAYMENT_PRODUCT", "DAYS_DECISION_YEAR", "CONTRACT_CLIENT_TYPE",
           "HIGH_DOWN_PAYMENT", "MISSING_AMT_GOODS_PRICE"]


def previous_cells(spark: SparkSession, base_dir: str, every_ratio: bool = False):
    """Applicants with all statistics of their earlier applications in one
    array, and what each place holds.  ``every_ratio`` adds the ratios that
    only the feature job uses."""
    loaded = load_previous(spark, base_dir)
    df = derive_previous_features(loaded)
    if not every_ratio:
        df = df.select(*loaded.columns, *[c for c in DERIVED if c not in loaded.columns])
    cells = statistic_cells(numeric_columns(df, exclude=(LOAN, KEY)))
    cells += [(f"PREV_LASTEST_{label}", "LAST",
               Statistic("LAST", f"2 * {LOAN} + IF({STATUS} = {literal(status)}, 1, 0)"))
              for label, status in STATUSES.items()]
    cells += category_cells(fit_one_hot(df, string_columns(df)))
    return rollup_cells(df, KEY, cells), cells


def previous_wide_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant, min, max, mean, variance and sum of every numeric,
    derived and one-hot column, plus the latest application's status, in
    long form (applicant, feature, stat, value)."""
    packed, cells = previous_cells(spark, base_dir)
    return rollup_rows(stored_wide(packed, "previous-rollup"), KEY, cells)


def previous_applicant_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant of either application table: count, status mix, two
    ratios and amount statistics of earlier applications."""
    df = derive_previous_features(load_previous(spark, base_dir))
    st = F.col(STATUS)
    aggs = [F.count(F.lit(1)).alias("PREV_COUNT")]
    for label, value in [("APPROVED", "Approved"), ("REFUSED", "Refused"),
                         ("CANCELED", "Canceled"), ("UNUSED", "Unused offer")]:
        aggs.append(F.avg(F.coalesce(st == F.lit(value), F.lit(False)).cast("int"))
                    .alias(f"PREV_{label}_PERC"))
    for feat in ["APP_CREDIT_PERC", "RATIO_ANNUITY_TO_CREDIT", "AMT_CREDIT"]:
        x = F.col(feat).cast("double")
        aggs += [F.min(x).alias(f"{feat}_MIN"), F.max(x).alias(f"{feat}_MAX"),
                 F.avg(x).alias(f"{feat}_MEAN"), F.var_samp(x).alias(f"{feat}_VAR"),
                 F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{feat}_SUM")]
    aggs.append(F.max_by(st, F.col(LOAN)).alias("PREV_LAST_STATUS"))
    per_applicant = df.groupBy(KEY).agg(*aggs)
    applicants = (read_table(spark, base_dir, "application_train", [KEY])
                  .unionByName(read_table(spark, base_dir, "application_test", [KEY]))
                  .distinct())
    out = applicants.join(per_applicant, KEY, "left")
    return out.withColumn("PREV_COUNT", F.coalesce(F.col("PREV_COUNT"), F.lit(0)).cast("long"))


def previous_status_group_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each earlier application with the number of its applicant's
    applications sharing its contract status.

    A grouped count joined back (instead of a window over the applicant)
    keeps a heavy applicant from landing in one task: the count is combined
    map-side and the join is split by adaptive skew handling.
    """
    df = read_table(spark, base_dir, "previous_application", [LOAN, KEY, STATUS])
    counts = (df.where(F.col(STATUS).isNotNull())
                .groupBy(KEY, STATUS).agg(F.count(F.lit(1)).alias("same_status_count")))
    return df.join(counts, [KEY, STATUS], "left").select(LOAN, KEY, STATUS, "same_status_count")
