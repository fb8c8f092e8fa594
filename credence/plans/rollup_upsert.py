"""Incremental per-applicant status rollup of earlier applications.

Each merged batch stores its own per-applicant contribution under its batch
id (overwritten if the same batch is merged again, so a repeat is a no-op);
the rollup table is then rebuilt only for the applicants the batch touches,
and every other applicant's row is carried over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.session import run_folder
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
COLUMNS = ["applications", "approved", "refused", "canceled", "unused", "last_decision_day"]


def status_rollup(rows: DataFrame) -> DataFrame:
    st = F.col("NAME_CONTRACT_STATUS")
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(st == "Approved").alias("approved"), F.count_if(st == "Refused").alias("refused"),
        F.count_if(st == "Canceled").alias("canceled"), F.count_if(st == "Unused offer").alias("unused"),
        F.max("DAYS_DECISION").alias("last_decision_day"))


def _combine(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(KEY).agg(
        *[F.sum(c).cast("long").alias(c) for c in COLUMNS[:-1]],
        F.max("last_decision_day").cast("int").alias("last_decision_day"))


def merge_batch(spark: SparkSession, store: str, batch_id: str, rows: DataFrame, version: int) -> DataFrame:
    """Merge one batch of earlier applications into the stored rollup and
    write the new table version; returns it."""
    rows.select(KEY, "NAME_CONTRACT_STATUS", "DAYS_DECISION") \
        .transform(status_rollup).write.mode("overwrite").parquet(f"{store}/contrib/batch={batch_id}")
    contrib = spark.read.parquet(f"{store}/contrib")
    touched = spark.read.parquet(f"{store}/contrib/batch={batch_id}").select(KEY)
    fresh = _combine(contrib.join(touched, KEY, "left_semi").drop("batch"))
    if version > 0:
        previous = spark.read.parquet(f"{store}/rollup/v={version - 1}")
        kept = previous.join(touched, KEY, "left_anti")
        table = kept.unionByName(fresh)
    else:
        table = fresh
    table.write.mode("overwrite").parquet(f"{store}/rollup/v={version}")
    return spark.read.parquet(f"{store}/rollup/v={version}")


def previous_rollup_upsert(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the rollup of the base set (even application ids), merge the
    update batch (odd ids), and merge that batch again to show it is a
    no-op; the final table equals the rollup of the whole table."""
    store = store or run_folder(spark, "previous-rollup")
    prev = read_table(spark, base_dir, "previous_application",
                      ["SK_ID_PREV", KEY, "NAME_CONTRACT_STATUS", "DAYS_DECISION"])
    merge_batch(spark, store, "base", prev.where(F.col("SK_ID_PREV") % 2 == 0), 0)
    merge_batch(spark, store, "update", prev.where(F.col("SK_ID_PREV") % 2 == 1), 1)
    return merge_batch(spark, store, "update", prev.where(F.col("SK_ID_PREV") % 2 == 1), 2) \
        .select(KEY, *COLUMNS)
