"""Loading raw tables against their declared schemas, and writing results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.sql import ident, project
from credence.sources.schemas import KEY_COLUMNS, RAW_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes SQL NULL so that every aggregate skips it."""
    fields = df.schema.fields
    floating = [f for f in fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floating:
        return df
    return project(df, {f.name: f"CASE WHEN isnan({ident(f.name)}) THEN NULL ELSE {ident(f.name)} END"
                        for f in floating})


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table, check it against its declared schema, null NaN.

    ``columns`` prunes the read; Parquet then scans only those columns.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(df, name)
    if columns is not None:
        df = df.select(*columns)
    return nan_to_null(df)


def read_tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in (names or RAW_TABLES)}


def key_is_null(name: str) -> Column:
    keys = KEY_COLUMNS.get(name, [])
    if not keys:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read, rejected (null key) and kept per table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_read"),
               F.count_if(key_is_null(name)).alias("rows_rejected"))
          .select(F.lit(name).alias("table"), "rows_read", "rows_rejected")
        for name, df in tables.items()
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("rows_kept", F.col("rows_read") - F.col("rows_rejected"))


def write_loaded(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write kept rows of each table as Parquet, and rejected rows aside."""
    for name, df in tables.items():
        bad = key_is_null(name)
        df.filter(~bad).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        df.filter(bad).write.mode("overwrite").parquet(f"{out_dir}/_rejected/{name}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", sort_by=None) -> None:
    """Feature and submission sink: Parquet by default, CSV with a header."""
    if sort_by:
        df = df.orderBy(*sort_by)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             drop_row_number: bool = True) -> DataFrame:
    """Headed CSV reader; a leading unnamed row-number column is dropped."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if drop_row_number and df.columns and df.columns[0] in ("_c0", ""):
        df = df.drop(df.columns[0])
    return nan_to_null(df)
