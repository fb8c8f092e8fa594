"""An upsert table kept as a log of per-batch key versions.

``foreachBatch`` writes each micro-batch's updated rows under its batch id,
overwriting that folder, so a replayed batch (after a restart) rewrites the
same rows instead of adding them twice.  Readers resolve each key to the row
of its highest batch id.  Together with the query's checkpoint this gives
exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, table_dir: str, schema) -> None:
    """Lay down an empty table, unless a run before this one has done so.

    A table then exists before its first batch, so readers need not take a
    failed read for an empty table.
    """
    spark.createDataFrame([], schema).withColumn("__batch", F.lit(-1).cast("long")) \
         .write.mode("ignore").parquet(f"{table_dir}/batch=-1")


def batch_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id).cast("long")) \
             .write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
    return write


def read_latest(spark: SparkSession, table_dir: str, keys, schema) -> DataFrame:
    """Current table: for each key the row written by its latest batch."""
    log = spark.read.parquet(table_dir)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(*[F.max_by(c, "batch").alias(c) for c in values])
    return latest.select(*schema.fieldNames())
