"""Raw table loading with schema checks, NaN nulling and key quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credence.session import run_folder
from credence.sources.schemas import RAW_TABLES
from credence.sources.tables import load_report, read_tables, write_loaded


def raw_table_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eight raw tables against their declared schemas, write the
    kept rows as Parquet (null-key rows go to a quarantine folder) and
    report rows read, rejected and kept per table."""
    tables = read_tables(spark, base_dir, RAW_TABLES)
    out_dir = out_dir or run_folder(spark, "raw")
    write_loaded(tables, out_dir)
    return load_report(tables)
