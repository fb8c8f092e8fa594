"""Applicants by month: credits, loans and cards side by side, and moves between arrears statuses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence.sources.tables import read_table

KEY, MONTH, CREDIT, LOAN = "SK_ID_CURR", "MONTHS_BALANCE", "SK_ID_BUREAU", "SK_ID_PREV"
ARREARS = ["1", "2", "3", "4", "5"]
#: Rows among which a task looks for repeated ones; bounds its memory.
TASK_ROWS = 500_000


def distinct_months(rows: DataFrame, owner: str) -> DataFrame:
    """One row per ``owner`` (a credit, loan or card) and month.

    A larger table gets more tasks, not larger ones.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-rows.count() // TASK_ROWS)), owner).dropDuplicates([owner, MONTH])


def applicant_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per applicant and month known to any of three histories.

    The histories are stacked and added up, which joins them in one shuffle and
    adds up within tasks first, so an applicant with very many loans is no
    burden.  The worst arrears of the last three months look back by months, not
    by rows, so a gap is skipped.  Rows delivered again count once.
    """
    owners = read_table(spark, base_dir, "bureau", [CREDIT, KEY]).dropDuplicates([CREDIT])
    credits = (distinct_months(read_table(spark, base_dir, "bureau_balance"), CREDIT).join(owners, CREDIT)
               .select(KEY, MONTH, F.lit(1).alias("outside_credits"),
                       F.coalesce(F.col("STATUS").isin(ARREARS), F.lit(False)).cast("int").alias("outside_arrears")))
    loans = (distinct_months(read_table(spark, base_dir, "pos_cash_balance", [LOAN, KEY, MONTH, "SK_DPD"]), LOAN)
             .select(KEY, MONTH, F.lit(1).alias("pos_loans"), F.col("SK_DPD").alias("dpd")))
    cards = (distinct_months(read_table(spark, base_dir, "credit_card_balance",
                                        [LOAN, KEY, MONTH, "SK_DPD", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"]), LOAN)
             .select(KEY, MONTH, F.lit(1).alias("cards"), F.col("SK_DPD").alias("dpd"), "AMT_BALANCE",
                     "AMT_CREDIT_LIMIT_ACTUAL"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (credits, loans, cards))
    counts = ["outside_credits", "outside_arrears", "pos_loans", "cards"]
    months = stacked.groupBy(KEY, MONTH).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        F.sum("AMT_BALANCE").alias("card_balance"), F.sum("AMT_CREDIT_LIMIT_ACTUAL").alias("card_limit"),
        F.max("dpd").alias("worst_dpd"))
    recent = Window.partitionBy(KEY).orderBy(MONTH).rangeBetween(-2, 0)
    return months.withColumn("worst_dpd_3m", F.max("worst_dpd").over(recent))


def arrears_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often credits move from each arrears status to each in the next month.

    A credit's months lie in one task from the start, so dropping repeated rows
    and looking at the next month take a single shuffle.
    """
    months = (read_table(spark, base_dir, "bureau_balance").repartition(CREDIT).dropDuplicates([CREDIT, MONTH])
              .withColumn("STATUS", F.coalesce("STATUS", F.lit("nan"))))
    following = Window.partitionBy(CREDIT).orderBy(MONTH).rangeBetween(1, 1)
    moves = (months.select(F.col("STATUS").alias("from_status"), F.max("STATUS").over(following).alias("to_status"))
             .where("to_status IS NOT NULL").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))
    # One row per pair of statuses from here on.
    total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return moves.withColumn("share", F.col("transitions") / total)
