"""Profiling tables: counts, duplicates, distributions and their summaries.

Each profile is one or two aggregate jobs over the whole table; only the
summary rows (one per column, bin or grid point) leave the executors.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.sql import ident, inline_of, literal, named_struct
from credence.operators.clean import FLOATING_TYPES
from credence.operators.quantiles import exact_quantiles


def unpivot_values(df: DataFrame, columns, ids=(), name="column_name", value="x",
                   cast="double") -> DataFrame:
    """(ids..., column name, value) for the given columns, values cast to
    one type."""
    projected = df.selectExpr(*[ident(i) for i in ids],
                              *[f"CAST({ident(c)} AS {cast}) AS {ident(c)}" for c in columns])
    return projected.unpivot(list(ids), list(columns), name, value)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Type, non-null, null and infinite counts of each column, by one aggregate
    over the whole table."""
    counts, lines = ["count(1) AS total"], []
    for i, f in enumerate(df.schema.fields):
        c = ident(f.name)
        counts.append(f"count({c}) AS present{i}")
        infinite = "0L"
        if isinstance(f.dataType, FLOATING_TYPES):
            infinite = f"infinite{i}"
            counts.append(f"count_if(abs({c}) = double('inf')) AS {infinite}")
        lines.append(named_struct({
            "table_name": literal(table_name), "column_name": literal(f.name),
            "data_type": literal(f.dataType.simpleString()), "rows": "total", "non_null": f"present{i}",
            "nulls": f"total - present{i}", "infinite": infinite}))
    return df.selectExpr(*counts).selectExpr(inline_of(lines))


QUARTILES = [0.25, 0.5, 0.75]


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """All rows, distinct rows (null equals null) and extra copies.

    Grouping by every column combines copies map-side, so even one row
    repeated a billion times reaches the shuffle as one partial count per
    partition.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
                 .select(F.lit(table_name).alias("table_name"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                         F.col("distinct_rows").cast("long"),
                         (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows"))
                         .cast("long").alias("duplicate_rows"))


def describe(df: DataFrame, columns, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Exact quartiles interpolate linearly between order statistics; with
    ``exact=False`` they come from ``percentile_approx`` whose rank error is
    at most count / accuracy, which keeps the aggregate buffer bounded.
    """
    long = unpivot_values(df, columns).where(F.col("x").isNotNull())
    quartiles = [] if exact else [F.percentile_approx("x", QUARTILES, accuracy).alias("q")]
    stats = long.groupBy("column_name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"), *quartiles)
    if exact:
        stats = stats.join(exact_quantiles(long, ["column_name"], QUARTILES, name="q"), "column_name")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min",
                      F.col("q")[0].cast("double").alias("p25"),
                      F.col("q")[1].cast("double").alias("p50"),
                      F.col("q")[2].cast("double").alias("p75"), "max")


def equal_width_histogram(df: DataFrame, columns, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each column's min and max.

    Bin i covers [m + i*w, m + (i+1)*w), the last also holding the maximum.
    The bin index from floor((x - m) / w) is corrected against the exact
    edges so rounding never moves a value across an edge.
    """
    long = unpivot_values(df, columns).where(F.col("x").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("x").alias("m"), F.max("x").alias("top"))
    ranges = ranges.withColumn("w", (F.col("top") - F.col("m")) / bins)
    edge = lambda i: F.col("m") + i * F.col("w")
    b0 = F.floor((F.col("x") - F.col("m")) / F.col("w")).cast("int")
    fixed = (F.when(F.col("x") < edge(b0), b0 - 1)
              .when(F.col("x") >= edge(b0 + 1), b0 + 1).otherwise(b0))
    binned = long.join(F.broadcast(ranges), "column_name").withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(0))
                .otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select("column_name", "m", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                         .alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select("column_name", "bin", edge(F.col("bin")).alias("lower"),
                      edge(F.col("bin") + 1).alias("upper"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def box_stats(long: DataFrame, group_cols) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group of a long
    (group..., x) frame: one aggregate for the quartiles, joined back (one
    row per group) for the whisker pass."""
    q = exact_quantiles(long, list(group_cols), QUARTILES, name="q")
    q = q.select(*group_cols, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = q.withColumns({"lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # One row per group (columns x labels): bounded by the schema, broadcast.
    j = long.join(F.broadcast(q), list(group_cols))
    inside = (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
    return j.groupBy(*group_cols, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))


def kernel_density(long: DataFrame, group_cols, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an equally spaced grid, with
    Scott's bandwidth h = s * n^(-1/5).

    Values are first counted per distinct value, then every distinct value
    contributes to the fixed grid: the work is linear in the data (grid size
    times distinct values), never quadratic.
    """
    stats = long.groupBy(*group_cols).agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    stats = stats.withColumns({"g0": F.col("lo") - 3 * F.col("h"),
                               "step": ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h")))
                               / (points - 1)})
    grid = stats.select(*group_cols, "n", "h", "g0", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("t", F.col("g0") + F.col("point") * F.col("step"))
    weights = long.groupBy(*group_cols, "x").agg(F.count(F.lit(1)).alias("k"))
    # The grid has ``points`` rows per group, a size fixed by the schema, so
    # it is broadcast and the per-point sums combine map-side.
    joined = weights.join(F.broadcast(grid), list(group_cols))
    z = (F.col("t") - F.col("x")) / F.col("h")
    kern = F.col("k") * F.exp(-0.5 * z * z)
    dens = joined.groupBy(*group_cols, "point", "t", "n", "h").agg(F.sum(kern).alias("acc"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(*group_cols, "point", F.col("t").alias("x"), (F.col("acc") / norm).alias("density"))


def value_frequencies(df: DataFrame, table_name: str, columns) -> DataFrame:
    """Count and share of each distinct non-null value per column."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("__total"))
    return counts.join(totals, "column_name").select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "rows",
        (F.col("rows") / F.col("__total")).alias("share"))


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def clip(c: Column, lo: Column, hi: Column) -> Column:
    """Clip to [lo, hi]; a missing value stays missing."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo), hi))
