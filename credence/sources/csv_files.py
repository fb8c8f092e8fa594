"""Raw tables delivered as CSV files, read back exactly as they were written.

Files have a header, and perhaps an unnamed first column that numbers the rows.
Texts may hold quotes, commas, line breaks and white space; a quote in a text is
doubled.  Empty text and NaN are missing values; NA, null and the like are texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from credence.functions.sql import ident
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.tables import SchemaMismatch, nan_to_null

#: Shared by reader and writer.
FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table from CSV, with its declared column types.

    Columns are matched by name, in any order; unnamed ones are dropped, and
    undeclared ones stay as texts.  A missing column, or a value that does not
    fit its type, is an error, not a null.  Quoted line breaks keep Spark from
    cutting a file, so large tables should come as many files.
    """
    reader = spark.read.options(**FORMAT).option("multiLine", "true")
    declared = {field.name: field.dataType for field in TABLE_SCHEMAS[table]}
    names = reader.csv(path).columns
    missing = declared.keys() - set(names)
    if missing:
        raise SchemaMismatch(f"{table}: missing column " + ", ".join(sorted(missing)))
    schema = T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in names])
    rows = reader.schema(schema).option("mode", "FAILFAST").csv(path)
    # Spark names an unnamed column after its place.
    return nan_to_null(rows.selectExpr(*(ident(name) for place, name in enumerate(names) if name != f"_c{place}")))


def write_csv_table(rows: DataFrame, path: str) -> None:
    """Write a table so that ``read_csv_table`` gives the same values back."""
    rows.write.options(**FORMAT).option("quoteAll", "true").csv(path)


def load_applicants(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Labelled applicants and those to be scored in one table, told apart by is_train."""
    train = read_csv_table(spark, train_path, "application_train")
    test = read_csv_table(spark, test_path, "application_test")
    columns = [field.name for field in TABLE_SCHEMAS["application_test"]]
    return train.selectExpr(columns[0], "TARGET", *columns[1:], "1 AS is_train").unionByName(
        test.selectExpr(columns[0], "CAST(NULL AS INT) AS TARGET", *columns[1:], "0 AS is_train"))
