"""Credits reported by other lenders and their monthly balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import flag, safe_ratio
from credence.operators.aggregate import rollup_cells, rollup_rows, share_of, statistic_cells
from credence.operators.clean import numeric_columns
from credence.operators.encode import category_cells, fit_one_hot
from credence.operators.group_statistics import Statistic
from credence.operators.ranking import running_sums
from credence.session import stored_wide
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
CREDIT = "SK_ID_BUREAU"
# Monthly arrears statuses: 0 none, 1..5 growing arrears, C closed, X unknown.
BALANCE_STATUSES = ["0", "1", "2", "3", "4", "5", "C", "X"]


def balance_summary(balance: DataFrame) -> DataFrame:
    """Per reported credit: month range, month count and status shares."""
    aggs = [F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
            F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
            F.avg("MONTHS_BALANCE").alias("MONTHS_BALANCE_MEAN"),
            F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE")]
    aggs += [share_of("STATUS", s).alias(f"STATUS_{s}_MEAN") for s in BALANCE_STATUSES]
    aggs.append(share_of("STATUS", None).alias("STATUS_nan_MEAN"))
    return balance.groupBy(CREDIT).agg(*aggs)


def bureau_balance_credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month range, month count and arrears-status mix of each credit."""
    return balance_summary(read_table(spark, base_dir, "bureau_balance"))


DERIVED = ["CREDIT_DURATION", "ENDDATE_DIF", "DEBT_PERCENTAGE", "DEBT_CREDIT_DIFF",
           "CREDIT_TO_ANNUITY_RATIO", "BUREAU_CREDIT_FACT_DIFF", "BUREAU_CREDIT_ENDDATE_DIFF",
           "BUREAU_CREDIT_DEBT_RATIO", "UTILIZATION_RATIO", "BUREAU_IS_DPD",
           "BUREAU_IS_DPD_OVER60", "BUREAU_IS_DPD_OVER120", "DAYS_CREDIT_mean",
           "last_DAYS_CREDIT", "BUREAU_AVG_LOAN_12M", "BUREAU_PCT_HIGH_DEBT_RATIO"]


def trailing_credit_mean(bureau: DataFrame, n: int, credit: str = CREDIT, split_ties: bool = False) -> DataFrame:
    """Mean DAYS_CREDIT over each credit and the n-1 credits before it in
    the applicant's (DAYS_CREDIT, ``credit``) order; null until n credits
    exist.

    Instead of a window over the applicant (one task per applicant), ranks
    and prefix sums come from bucketed running sums, and the sum n rows
    back is an equi-join on (applicant, rank - n + 1): a heavy applicant is
    spread over many join keys.
    """
    base = bureau.select(KEY, credit, F.col("DAYS_CREDIT").cast("double").alias("d"),
                         F.lit(1).alias("one"))
    ranked = running_sums(base, [KEY], ["d", credit], ["one", "d"], split_ties=split_ties)
    ranked = ranked.select(KEY, credit, F.col("one_before").alias("rank"), "d",
                           F.col("d_before").alias("before"))
    back = ranked.select(KEY, (F.col("rank") + (n - 1)).alias("rank"),
                         F.col("before").alias("before_start"))
    j = ranked.join(back, [KEY, "rank"], "left")
    total = F.col("before") + F.col("d") - F.col("before_start")
    return j.select(credit, F.when(F.col("rank") >= n - 1, total / n).alias("BUREAU_AVG_LOAN_12M"))


def derive_credit_features(bureau: DataFrame) -> DataFrame:
    """Per-credit features plus applicant-level history statistics.

    The applicant mean and last credit day are a grouped aggregate joined
    back; the trailing 12-credit mean comes from ranks and running sums in
    (DAYS_CREDIT, SK_ID_BUREAU) order; the high-debt share is one global
    aggregate broadcast as a single row.
    """
    c = F.col
    out = bureau.withColumns({
        "CREDIT_DURATION": c("DAYS_CREDIT") - c("DAYS_CREDIT_ENDDATE"),
        "ENDDATE_DIF": c("DAYS_CREDIT_ENDDATE") - c("DAYS_ENDDATE_FACT"),
        "DEBT_PERCENTAGE": safe_ratio("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"),
        "DEBT_CREDIT_DIFF": c("AMT_CREDIT_SUM") - c("AMT_CREDIT_SUM_DEBT"),
        "CREDIT_TO_ANNUITY_RATIO": safe_ratio("AMT_CREDIT_SUM", "AMT_ANNUITY"),
        "BUREAU_CREDIT_FACT_DIFF": c("DAYS_CREDIT") - c("DAYS_ENDDATE_FACT"),
        "BUREAU_CREDIT_ENDDATE_DIFF": c("DAYS_CREDIT") - c("DAYS_CREDIT_ENDDATE"),
        "BUREAU_CREDIT_DEBT_RATIO": safe_ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM"),
        "UTILIZATION_RATIO": safe_ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT"),
        "BUREAU_IS_DPD": flag(c("CREDIT_DAY_OVERDUE") > 0),
        "BUREAU_IS_DPD_OVER60": flag(c("CREDIT_DAY_OVERDUE") > 60),
        "BUREAU_IS_DPD_OVER120": flag(c("CREDIT_DAY_OVERDUE") > 120),
    })
    per_applicant = bureau.groupBy(KEY).agg(
        F.avg("DAYS_CREDIT").alias("DAYS_CREDIT_mean"),
        F.max_by("DAYS_CREDIT", F.struct("DAYS_CREDIT", CREDIT)).alias("last_DAYS_CREDIT"))
    out = out.join(per_applicant, KEY, "left")
    out = out.join(trailing_credit_mean(bureau, 12), CREDIT, "left")
    share = bureau.agg(F.avg(flag(c("AMT_CREDIT_SUM_DEBT") > 0.5 * c("AMT_CREDIT_SUM")).cast("double"))
                       .alias("BUREAU_PCT_HIGH_DEBT_RATIO"))
    return out.crossJoin(F.broadcast(share))


def bureau_credit_derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outside credit: duration, debt and overdue features plus the
    applicant's history statistics attached to each credit."""
    df = derive_credit_features(read_table(spark, base_dir, "bureau"))
    return df.select(CREDIT, KEY, *DERIVED)


CATEGORIES = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]


def bureau_cells(spark: SparkSession, base_dir: str):
    """Applicants with all statistics of their outside credits in one array,
    and what each place holds."""
    bureau = read_table(spark, base_dir, "bureau")
    summary = balance_summary(read_table(spark, base_dir, "bureau_balance"))
    table = derive_credit_features(bureau).join(summary, CREDIT, "left")
    cells = statistic_cells(numeric_columns(table, exclude=(KEY, CREDIT))) + [("BUR_COUNT", "SIZE", Statistic("SIZE"))]
    cells += category_cells(fit_one_hot(bureau, CATEGORIES))
    return rollup_cells(table, KEY, cells, rows=bureau), cells


def bureau_applicant_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-level rollup: month summaries per credit joined to credits, then
    five statistics of every credit-level number and category per applicant
    (long form), plus the applicant's credit count."""
    packed, cells = bureau_cells(spark, base_dir)
    return rollup_rows(stored_wide(packed, "bureau-rollup"), KEY, cells)


def skewed_applicant_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 12-credit mean of each credit in the register.

    One applicant may hold a third of all credits, many of them opened on the
    same day; those are shared among tasks too.
    """
    credits = read_table(spark, base_dir, "credit_register")
    means = trailing_credit_mean(credits, 12, "CREDIT_ID", split_ties=True)
    return credits.select("CREDIT_ID", KEY, "DAYS_CREDIT").join(means, "CREDIT_ID")
