"""Point-of-sale and cash loans, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import flag, ieee_ratio
from credence.operators.aggregate import latest_snapshot, mode_value, rollup_cells, rollup_rows, statistic_cells
from credence.operators.clean import cap_infinite, numeric_columns
from credence.functions.sql import ident
from credence.operators.encode import category_cells, fit_one_hot
from credence.operators.group_statistics import Statistic
from credence.session import stored, stored_wide
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
MONTH = "MONTHS_BALANCE"
STATUS = "NAME_CONTRACT_STATUS"


def load_pos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pos_cash_balance")


def distinct_months(pos: DataFrame) -> DataFrame:
    """Exact repeated rows count once: one row per (loan, month).

    Rows equal in loan and month are copies, so de-duplicating on those two
    keys is exact; the hash aggregate removes copies map-side before the
    shuffle, which also defuses one massively repeated row.
    """
    return pos.dropDuplicates([LOAN, MONTH])


def derive_monthly_features(pos: DataFrame, cap: bool = True) -> DataFrame:
    c = F.col
    out = pos.withColumns({
        "CNT_INSTALMENT_DIFF": c("CNT_INSTALMENT") - c("CNT_INSTALMENT_FUTURE"),
        "DPD": c("SK_DPD") - c("SK_DPD_DEF"),
        "DPD_FLAG": flag(c("SK_DPD") > 0),
        "DPD_DEF_FLAG": flag(c("SK_DPD_DEF") > 0),
        "OVERDUE_RATIO": ieee_ratio("SK_DPD", "CNT_INSTALMENT"),
        "OVERDUE_DEF_RATIO": ieee_ratio("SK_DPD_DEF", "CNT_INSTALMENT"),
    })
    return cap_infinite(out, ["OVERDUE_RATIO", "OVERDUE_DEF_RATIO"]) if cap else out


MONTHLY_FEATURES = ["CNT_INSTALMENT_DIFF", "DPD", "DPD_FLAG", "DPD_DEF_FLAG", "OVERDUE_RATIO",
                    "OVERDUE_DEF_RATIO"]


def pos_monthly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan month: instalment difference, tolerated days past due,
    flags and overdue ratios with infinities capped at column extremes."""
    df = derive_monthly_features(distinct_months(load_pos(spark, base_dir)))
    return df.select(LOAN, MONTH, KEY, *MONTHLY_FEATURES)


def snapshots(pos: DataFrame) -> DataFrame:
    """Latest known state per loan: each column's last non-null value by month."""
    return latest_snapshot(pos, [KEY, LOAN], MONTH)


def pos_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots(load_pos(spark, base_dir))


def loan_flags(snap: DataFrame) -> DataFrame:
    c = F.col
    return snap.withColumns({
        "COMPLETED_FLAG": flag(c(STATUS) == F.lit("Completed")),
        "OVERDUE_FLAG": flag((c("SK_DPD_DEF") > 0) & (c("CNT_INSTALMENT_FUTURE") > 0)),
    })


def snapshot_flags(snap: DataFrame) -> DataFrame:
    c = F.col
    return loan_flags(snap).withColumns({
        "DPD_FLAG": flag(c("SK_DPD") > 0),
        "DPD_DEF_FLAG": flag(c("SK_DPD_DEF") > 0),
    })


def pos_cash_cells(spark: SparkSession, base_dir: str):
    """Applicants with all statistics of their months and latest snapshots in
    one array, and what each place holds."""
    pos = load_pos(spark, base_dir)
    monthly = stored(derive_monthly_features(distinct_months(pos)), "pos-cash-months")
    vocabulary = fit_one_hot(monthly, [STATUS])
    months = statistic_cells({f"POS_{c}": ident(c) for c in numeric_columns(monthly, exclude=(LOAN, KEY))})
    months += category_cells(vocabulary, "POS_")

    # Monthly features too are taken at their last known value, not derived anew.
    snap = stored(loan_flags(snapshots(monthly)), "pos-cash-snapshots")
    latest = statistic_cells({f"POS_FILTER_{c}": ident(c) for c in numeric_columns(snap, exclude=(LOAN, KEY))})
    latest += [(f"{state}_COUNT", "SUM", Statistic("SUM", f"{state}_FLAG")) for state in ("COMPLETED", "OVERDUE")]
    latest += category_cells(fit_one_hot(snap, [STATUS]), "POS_FILTER_")
    both = rollup_cells(monthly, KEY, months, "months").join(rollup_cells(snap, KEY, latest, "latest"), KEY)
    return both.select(KEY, F.concat("months", "latest").alias("cells")), months + latest


def pos_cash_applicant_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant in long form: statistics of monthly features and status
    dummies ('POS_'), of the same columns in latest snapshots
    ('POS_FILTER_'), and the counts of completed and overdue loans."""
    packed, cells = pos_cash_cells(spark, base_dir)
    return rollup_rows(stored_wide(packed, "pos-cash-rollup"), KEY, cells)


def _nonfinite_to_zero(c):
    return F.when(F.isnan(c) | c.isNull(), F.lit(0.0)).otherwise(c)


def pos_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled applicant: completed, overdue, past-due and
    past-tolerance loan counts from latest snapshots, joined to min, max,
    mean and deviation of eight monthly columns (infinite ratios kept,
    missing statistics as 0)."""
    pos = load_pos(spark, base_dir)
    snap = snapshot_flags(snapshots(pos))
    counts = snap.groupBy(KEY).agg(
        F.sum("COMPLETED_FLAG").cast("long").alias("COMPLETED_COUNT"),
        F.sum("OVERDUE_FLAG").cast("long").alias("OVERDUE_COUNT"),
        F.sum("DPD_FLAG").cast("long").alias("DPD_FLAG_COUNT"),
        F.sum("DPD_DEF_FLAG").cast("long").alias("DPD_DEF_FLAG_COUNT"))
    monthly = derive_monthly_features(pos, cap=False)
    cols = ["MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF",
            "DPD", "OVERDUE_RATIO", "OVERDUE_DEF_RATIO"]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}_MIN"), F.max(x).alias(f"{c}_MAX"),
                 F.avg(x).alias(f"{c}_MEAN"), F.stddev_samp(x).alias(f"{c}_STD")]
    stats = monthly.groupBy(KEY).agg(*aggs)
    stats = stats.withColumns({f"{c}_{s}": _nonfinite_to_zero(F.col(f"{c}_{s}"))
                               for c in cols for s in ("MIN", "MAX", "MEAN", "STD")})
    labelled = (read_table(spark, base_dir, "application_train", [KEY, "TARGET"])
                .where(F.col("TARGET").isNotNull()))
    return labelled.join(counts, KEY, "inner").join(stats, KEY, "inner")


def _profile(pos: DataFrame, key: str, numbers) -> DataFrame:
    aggs = []
    for c in numbers:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
                 F.avg(c).alias(f"{c}_mean"), F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_sum")]
    aggs += [mode_value(STATUS).alias(f"{STATUS}_mode"),
             F.count_distinct(STATUS).alias(f"{STATUS}_nunique"),
             F.count(STATUS).alias(f"{STATUS}_count")]
    return pos.groupBy(key).agg(*aggs)


def pos_loan_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: its applicant, number statistics and status mode,
    distinct count and non-null count."""
    pos = load_pos(spark, base_dir)
    prof = _profile(pos, LOAN, ["MONTHS_BALANCE", "CNT_INSTALMENT_FUTURE", "SK_DPD"])
    owner = pos.groupBy(LOAN).agg(F.min(KEY).alias(KEY))
    return owner.join(prof, LOAN)


def pos_applicant_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: number statistics of months (the loan id aggregated
    like any number) and status mode, distinct count and non-null count."""
    return _profile(load_pos(spark, base_dir), KEY, [LOAN, "MONTHS_BALANCE", "SK_DPD"])
