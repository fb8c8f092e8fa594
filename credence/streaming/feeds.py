"""Streaming jobs over the history feeds.

Each job reads a table folder as an unbounded Parquet stream with its
declared schema, keeps its state in a checkpoint under the shared folder,
and writes an upsert or append table.  ``run_*`` functions drive a stream
until the available files are consumed (``availableNow``), so calling them
again after more files arrive continues from the checkpoint; the result
always equals the batch computation over everything read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.session import run_folder
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.tables import nan_to_null, read_table
from credence.streaming.upsert import batch_writer, create_table, read_latest


#: Files that one batch reads at most.
FILES_PER_BATCH = 200


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A table as a stream: ``source`` is a folder of Parquet files or a
    single file; rows are checked against the declared schema."""
    stream = (spark.readStream.schema(TABLE_SCHEMAS[table])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source))
    return nan_to_null(stream)


def _run(query_builder, checkpoint: str):
    """Read all files that are there."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _upsert(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    create_table(stream.sparkSession, table_dir, stream.schema)
    _run(stream.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir)), checkpoint)


def _table_source(base_dir: str, table: str) -> str:
    """The table's file as a glob, which the file stream source accepts
    like a folder of one file."""
    return f"{base_dir.rstrip('/')}/{{{table}.parquet}}"


# --- installments: per-loan running totals --------------------------------

LOAN_TOTALS = ("SK_ID_PREV bigint, SK_ID_CURR bigint, payment_rows bigint, total_due double, "
               "total_paid double, late_payments bigint, last_entry_day double")


def run_installment_totals(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Per-loan payment rows, paid total, late payments and last entry day
    from one stream, and the due total over distinct scheduled instalments
    from a second, de-duplicated stream; both are upserted by loan."""
    rows = read_stream(spark, source, "installments_payments")
    paid = rows.groupBy("SK_ID_PREV").agg(
        F.min("SK_ID_CURR").alias("SK_ID_CURR"), F.count(F.lit(1)).alias("payment_rows"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("total_paid"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("late_payments"),
        F.max("DAYS_ENTRY_PAYMENT").alias("last_entry_day"))
    _upsert(paid, f"{work_dir}/paid", f"{work_dir}/_checkpoints/paid")
    schedule = read_stream(spark, source, "installments_payments").dropDuplicates(
        ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
         "AMT_INSTALMENT"])
    due = schedule.groupBy("SK_ID_PREV").agg(F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0))
                                             .alias("total_due"))
    _upsert(due, f"{work_dir}/due", f"{work_dir}/_checkpoints/due")
    return installment_totals_table(spark, work_dir)


def installment_totals_table(spark: SparkSession, work_dir: str) -> DataFrame:
    paid_schema = T.StructType([f for f in T._parse_datatype_string(LOAN_TOTALS).fields
                                if f.name != "total_due"])
    due_schema = T.StructType([T.StructField("SK_ID_PREV", T.LongType()),
                               T.StructField("total_due", T.DoubleType())])
    paid = read_latest(spark, f"{work_dir}/paid", ["SK_ID_PREV"], paid_schema)
    due = read_latest(spark, f"{work_dir}/due", ["SK_ID_PREV"], due_schema)
    return paid.join(due, "SK_ID_PREV", "left").select(
        "SK_ID_PREV", "SK_ID_CURR", "payment_rows", F.coalesce("total_due", F.lit(0.0)).alias("total_due"),
        "total_paid", "late_payments", "last_entry_day")


def installment_stream_loan_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_installment_totals(spark, _table_source(base_dir, "installments_payments"),
                                  work_dir or run_folder(spark, "installment-stream"))


# --- point of sale: latest known state ------------------------------------

POS_COLUMNS = ["CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF"]


def run_pos_latest(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Latest non-null value of each column by month per loan, as a
    stateful streaming aggregate: a late row of an older month never wins
    over a newer one, and repeated rows change nothing."""
    rows = read_stream(spark, source, "pos_cash_balance")
    month = F.col("MONTHS_BALANCE")
    latest = rows.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(
        F.max(month).alias("MONTHS_BALANCE"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), month)).alias(c) for c in POS_COLUMNS])
    _upsert(latest, f"{work_dir}/latest", f"{work_dir}/_checkpoints/latest")
    schema = TABLE_SCHEMAS["pos_cash_balance"]
    ordered = T.StructType([schema["SK_ID_CURR"], schema["SK_ID_PREV"], schema["MONTHS_BALANCE"],
                            *[schema[c] for c in POS_COLUMNS]])
    return read_latest(spark, f"{work_dir}/latest", ["SK_ID_CURR", "SK_ID_PREV"], ordered)


def pos_stream_latest_status(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_pos_latest(spark, _table_source(base_dir, "pos_cash_balance"),
                          work_dir or run_folder(spark, "pos-stream"))


# --- bureau balance: status counts ----------------------------------------

def run_bureau_status_counts(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Months per credit by arrears status; a re-delivered (credit, month)
    row counts once (streaming de-duplication state)."""
    rows = read_stream(spark, source, "bureau_balance").dropDuplicates(["SK_ID_BUREAU", "MONTHS_BALANCE"])
    st = F.col("STATUS")
    arrears = st.isin("1", "2", "3", "4", "5")
    counts = rows.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(arrears).alias("arrears_months"),
        F.coalesce(F.max(F.when(arrears, st.cast("int"))), F.lit(0)).alias("worst_status"),
        F.count_if(st == "C").alias("closed_months"),
        F.count_if((st == "X") | st.isNull()).alias("unknown_months"),
        F.min("MONTHS_BALANCE").alias("first_month"), F.max("MONTHS_BALANCE").alias("last_month"))
    _upsert(counts, f"{work_dir}/counts", f"{work_dir}/_checkpoints/counts")
    schema = T._parse_datatype_string(
        "SK_ID_BUREAU bigint, months bigint, arrears_months bigint, worst_status int, "
        "closed_months bigint, unknown_months bigint, first_month int, last_month int")
    return read_latest(spark, f"{work_dir}/counts", ["SK_ID_BUREAU"], schema)


def bureau_balance_stream_status_counts(spark: SparkSession, base_dir: str,
                                        work_dir: str | None = None) -> DataFrame:
    return run_bureau_status_counts(spark, _table_source(base_dir, "bureau_balance"),
                                    work_dir or run_folder(spark, "bureau-balance-stream"))


# --- cards: over-limit alerts ---------------------------------------------

def run_card_alerts(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """One alert per card month whose balance exceeds a positive limit,
    appended exactly once to a Parquet sink (the file sink commits each
    batch through the checkpoint log)."""
    rows = read_stream(spark, source, "credit_card_balance")
    alerts = (rows.where((F.col("AMT_CREDIT_LIMIT_ACTUAL") > 0)
                         & (F.col("AMT_BALANCE") > F.col("AMT_CREDIT_LIMIT_ACTUAL")))
                  .dropDuplicates(["SK_ID_PREV", "MONTHS_BALANCE"])
                  .select("SK_ID_PREV", "MONTHS_BALANCE", "SK_ID_CURR", "AMT_BALANCE",
                          "AMT_CREDIT_LIMIT_ACTUAL",
                          (F.col("AMT_BALANCE") - F.col("AMT_CREDIT_LIMIT_ACTUAL")).alias("over_limit")))
    _run(alerts.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/alerts"),
         f"{work_dir}/_checkpoints/alerts")
    return spark.read.schema(alerts.schema).parquet(f"{work_dir}/alerts")


def card_stream_overlimit_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_card_alerts(spark, _table_source(base_dir, "credit_card_balance"),
                           work_dir or run_folder(spark, "card-stream"))


# --- instalments: settlement by receipts ------------------------------------

DAY_TOTALS = "INSTALMENT_ID bigint, DAYS_ENTRY_PAYMENT int, receipts bigint, paid_cents bigint"


def run_settlement(spark: SparkSession, source: str, schedule: DataFrame, work_dir: str) -> DataFrame:
    """Settle the scheduled instalments by the receipts that have arrived.

    The stream keeps which receipts it has seen and what was paid for each
    instalment on each day.  A late receipt changes its own day's total only;
    the day on which an instalment was settled follows from the totals, so it
    moves as needed.  Receipts without a scheduled instalment are written to
    ``work_dir/unmatched``.
    """
    receipts = read_stream(spark, source, "payment_receipts").dropDuplicates(["PAYMENT_ID"])
    days = receipts.groupBy("INSTALMENT_ID", "DAYS_ENTRY_PAYMENT").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("PAID_CENTS").alias("paid_cents"))
    _upsert(days, f"{work_dir}/days", f"{work_dir}/_checkpoints/days")
    unmatched = receipts.join(schedule.select("INSTALMENT_ID"), "INSTALMENT_ID", "left_anti")
    _run(unmatched.writeStream.outputMode("append").format("parquet").option("path", f"{work_dir}/unmatched"),
         f"{work_dir}/_checkpoints/unmatched")
    return settle(schedule, read_latest(spark, f"{work_dir}/days", ["INSTALMENT_ID", "DAYS_ENTRY_PAYMENT"],
                                        T._parse_datatype_string(DAY_TOTALS)))


def settle(schedule: DataFrame, days: DataFrame) -> DataFrame:
    """When the payments of each instalment first reached what was due."""
    order = Window.partitionBy("INSTALMENT_ID").orderBy("DAYS_ENTRY_PAYMENT")
    paid = days.withColumn("so_far", F.sum("paid_cents").over(order))
    due = schedule.select("INSTALMENT_ID", "SK_ID_PREV", "SK_ID_CURR", "DAYS_INSTALMENT", "DUE_CENTS")
    # An instalment has one row for each day on which something was paid.
    settled = due.join(paid, "INSTALMENT_ID", "left").groupBy(*due.columns).agg(
        F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
        F.coalesce(F.sum("paid_cents"), F.lit(0)).alias("paid_cents"),
        F.min(F.when(F.col("so_far") >= F.col("DUE_CENTS"), F.col("DAYS_ENTRY_PAYMENT"))).alias("settled_day"))
    return settled.select("INSTALMENT_ID", "SK_ID_PREV", "SK_ID_CURR", "DUE_CENTS", "receipts", "paid_cents",
                          "settled_day", (F.col("settled_day") - F.col("DAYS_INSTALMENT")).alias("days_late"))


def instalment_settlement_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_settlement(spark, _table_source(base_dir, "payment_receipts"),
                          read_table(spark, base_dir, "instalment_schedule"),
                          work_dir or run_folder(spark, "settlement-stream"))
