"""Projection and cleaning operators: type-driven column choice, day and
sentinel nulling, infinity handling, name hygiene and schema narrowing."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.columns import INF, finite_or_null
from credence.functions.sql import ident, literal, project

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

# Whole cell values that stand for "missing" in the raw application files.
APPLICATION_SENTINELS = ["XNA", "Unknown", "not specified"]
# Earlier applications only use XNA; XAP ("not applicable") is a real value.
PREVIOUS_SENTINELS = ["XNA"]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def floating_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, FLOATING_TYPES) and f.name not in exclude]


def mask_days(df: DataFrame, token: str = "DAYS") -> DataFrame:
    """Null every value >= 0 in columns whose name contains ``token``.

    Day offsets are negative in the past; 0 and the 365243 "never" marker
    carry no date.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in schema if token in c and isinstance(schema[c], NUMERIC_TYPES)]
    return project(df, {c: f"CASE WHEN {ident(c)} < 0 THEN {ident(c)} END" for c in cols}) if cols else df


def null_sentinels(df: DataFrame, tokens=APPLICATION_SENTINELS, columns=None) -> DataFrame:
    cols = columns if columns is not None else string_columns(df)
    listed = ", ".join(literal(t) for t in tokens)
    return project(df, {c: f"CASE WHEN {ident(c)} IN ({listed}) THEN NULL ELSE {ident(c)} END"
                        for c in cols}) if cols else df


def null_infinite(df: DataFrame, columns=None) -> DataFrame:
    cols = columns if columns is not None else floating_columns(df)
    return project(df, {c: f"CASE WHEN abs({ident(c)}) < double('inf') THEN {ident(c)} END"
                        for c in cols}) if cols else df


def cap_infinite(df: DataFrame, columns) -> DataFrame:
    """Replace +inf by the column's largest finite value and -inf by its
    smallest, over the whole table (null if there is none).

    The extremes come from one global aggregate, a single row that is
    cross-joined as a broadcast.
    """
    if not columns:
        return df
    aggs = []
    for c in columns:
        fin = finite_or_null(c)
        aggs += [F.max(fin).alias(f"__hi_{c}"), F.min(fin).alias(f"__lo_{c}")]
    extremes = df.agg(*aggs)
    joined = df.crossJoin(F.broadcast(extremes))
    out = joined.withColumns({
        c: F.when(F.col(c) == INF, F.col(f"__hi_{c}"))
            .when(F.col(c) == -INF, F.col(f"__lo_{c}"))
            .otherwise(F.col(c))
        for c in columns})
    return out.drop(*[f"__{s}_{c}" for c in columns for s in ("hi", "lo")])


# Characters that some model libraries refuse in feature names.
_UNSAFE_NAME_CHARS = "{}[]:,\"'"
_UNSAFE_RE = re.compile("[" + re.escape(_UNSAFE_NAME_CHARS) + "]")


def sanitize_name(name: str) -> str:
    return _UNSAFE_RE.sub("", name)


# Integer types in widening order, with their inclusive ranges.
INTEGER_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647),
                  ("bigint", -9223372036854775808, 9223372036854775807)]
FLOAT32_MAX = 3.4028234663852886e38


def narrowing_plan(df: DataFrame, table_name: str = "") -> DataFrame:
    """Smallest type whose range strictly contains each numeric column.

    Integer and floating columns are unpivoted separately (each keeps an
    exact value type) and one grouped min/max gives every column's range;
    the decision is a projection over one row per column.  An all-null
    column keeps its type.
    """
    from credence.operators.profile import unpivot_values

    spark = df.sparkSession
    fields = [f for f in df.schema.fields if isinstance(f.dataType, INTEGRAL_TYPES + FLOATING_TYPES)]
    schema = ("table_name string, column_name string, input_type string, "
              "min_value double, max_value double, narrow_type string")
    if not fields:
        return spark.createDataFrame([], schema)
    parts = []
    for kind, cast in ((INTEGRAL_TYPES, "bigint"), (FLOATING_TYPES, "double")):
        cols = [f.name for f in fields if isinstance(f.dataType, kind)]
        if cols:
            whole = F.col("x") if cast == "bigint" else F.lit(None)
            parts.append(unpivot_values(df, cols, cast=cast)
                         .groupBy("column_name").agg(F.min("x").cast("double").alias("mn"),
                                                     F.max("x").cast("double").alias("mx"),
                                                     F.min(whole).cast("decimal(20,0)").alias("imn"),
                                                     F.max(whole).cast("decimal(20,0)").alias("imx")))
    stats = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    types = spark.createDataFrame([(f.name, f.dataType.simpleString(),
                                    isinstance(f.dataType, INTEGRAL_TYPES)) for f in fields],
                                  "column_name string, input_type string, integral boolean")
    j = types.join(stats, "column_name", "left")
    imn, imx = F.col("imn"), F.col("imx")
    int_choice = F.col("input_type")
    for tname, lo, hi in reversed(INTEGER_RANGES):
        int_choice = F.when((imn > F.lit(lo).cast("decimal(20,0)"))
                            & (imx < F.lit(hi).cast("decimal(20,0)")), F.lit(tname)).otherwise(int_choice)
    inside = (F.col("mn") > -FLOAT32_MAX) & (F.col("mx") < FLOAT32_MAX)
    float_choice = F.when(inside, F.lit("float")).otherwise(F.lit("double"))
    choice = (F.when(F.col("mn").isNull(), F.col("input_type"))
               .when(F.col("integral"), int_choice).otherwise(float_choice))
    return j.select(F.lit(table_name).alias("table_name"), "column_name", "input_type",
                    F.col("mn").alias("min_value"), F.col("mx").alias("max_value"),
                    choice.alias("narrow_type"))
