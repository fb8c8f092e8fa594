"""Exact ranks and running sums over very large groups.

A window ordered over a whole group puts the group in one task.  Instead,
each group's order range is cut into buckets at approximate quantiles (a
pure function of the value, so it is deterministic), per-bucket totals give
exclusive offsets in a table of groups x buckets rows, and the
window only runs inside one (group, bucket).  The result is exact; only the
bucket sizes depend on the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_range_bucket(df: DataFrame, groups, order_col: str, buckets: int,
                     name: str = "__bucket") -> DataFrame:
    """Bucket index per row: the number of the group's cut points strictly
    below the value.  Equal values always share a bucket."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx(order_col, probs, max(10000, 10 * buckets)))
        .alias("__cuts"))
    # One row per group; Spark broadcasts it only if it is small.
    j = df.join(cuts, list(groups), "left")
    bucket = F.size(F.filter("__cuts", lambda c: c < F.col(order_col)))
    return j.withColumn(name, F.coalesce(bucket, F.lit(0))).drop("__cuts")


#: Groups of up to so many rows are not cut.
SMALL_GROUP = 256


def add_tie_bucket(df: DataFrame, groups, order_cols, buckets: int, name: str = "__bucket") -> DataFrame:
    """As ``add_range_bucket``, but equal values may be cut further.

    A value at a cut point has a bucket of its own, which is cut again by the
    second order column, so that a group with few distinct values is spread as
    well.  Small groups stay whole.
    """
    first, second = order_cols[:2]
    probs = [i / buckets for i in range(1, buckets)]

    def cuts(column, rows):
        return F.when(F.count(F.lit(1)) > rows, F.array_distinct(
            F.percentile_approx(column, probs, max(10000, 10 * buckets))))

    # Groups too small to be cut have no row, so few are left.
    by_group = df.groupBy(*groups).agg(cuts(first, SMALL_GROUP).alias("__cuts")).where("__cuts IS NOT NULL")
    level = (2 * F.size(F.filter("__cuts", lambda c: c < F.col(first)))
             + F.array_contains("__cuts", F.col(first)).cast("int"))
    j = df.join(by_group, list(groups), "left").withColumn("__level", F.coalesce(level, F.lit(0))).drop("__cuts")
    by_value = (j.where("__level % 2 = 1").groupBy(*groups, "__level")
                .agg(cuts(second, SMALL_GROUP).alias("__cuts")).where("__cuts IS NOT NULL"))
    within = F.coalesce(F.size(F.filter("__cuts", lambda c: c < F.col(second))), F.lit(0))
    return (j.join(by_value, [*groups, "__level"], "left")
            .withColumn(name, F.col("__level").cast("long") * buckets + within).drop("__cuts", "__level"))


def bucket_offsets(df: DataFrame, groups, value_cols, bucket: str = "__bucket") -> DataFrame:
    """Exclusive running totals of ``value_cols`` over the buckets of each
    group: a small table with one row per (group, bucket)."""
    totals = df.groupBy(*groups, bucket).agg(*[F.sum(v).alias(v) for v in value_cols])
    w = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*groups, bucket,
                         *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"__off_{v}")
                           for v in value_cols])


def running_sums(df: DataFrame, groups, order_cols, value_cols, buckets: int = 64,
                 split_ties: bool = False) -> DataFrame:
    """Adds ``{v}_before``: the sum of ``v`` over rows of the same group that
    come strictly earlier in ``order_cols`` (a total order within a group).
    The first order column drives the buckets, and with ``split_ties`` the
    second one cuts those that one value fills."""
    b = add_tie_bucket(df, groups, order_cols, buckets) if split_ties \
        else add_range_bucket(df, groups, order_cols[0], buckets)
    offsets = bucket_offsets(b, groups, value_cols)
    j = b.join(offsets, [*groups, "__bucket"], "left")
    w = (Window.partitionBy(*groups, "__bucket").orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, -1))
    out = j.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(w), F.lit(0)) + F.col(f"__off_{v}")
                         for v in value_cols})
    return out.drop("__bucket", *[f"__off_{v}" for v in value_cols])
