"""Exact quantiles of very large groups.

Spark's ``percentile`` keeps every distinct value of a group in one buffer.
Here a sketch only proposes, for each quantile, two cut points close around it.
Exact counts between the cuts then tell which range holds the wanted rank, and
only the values of that range are put in order.  A poor sketch would make the
ranges larger, never the result wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch misplaces a value by at most one part in so many of its group.
ACCURACY = 10_000

#: The cuts of so many groups fit into every task.
MOST_GROUPS = 100_000


def exact_quantiles(long: DataFrame, groups: list[str], probs: list[float], value: str = "x",
                    name: str = "quantiles") -> DataFrame:
    """One row per group with the array ``name`` of its quantiles at ``probs``.

    Quantiles interpolate linearly between neighbouring values.  Missing values
    and rows that lack a group do not count; a group without values has no row.
    Groups are meant to be features, labels or categories, and more than
    ``MOST_GROUPS`` are an error.
    """
    rows = long.select(*groups, F.col(value).cast("double").alias("x")).where(
        " AND ".join(f"`{column}` IS NOT NULL" for column in ("x", *groups)))
    around = sorted({min(1.0, max(0.0, p + step / ACCURACY)) for p in probs for step in (-2, 2)})
    sketch = rows.groupBy(*groups).agg(
        F.count("x").alias("n"), F.array_distinct(F.percentile_approx("x", around, ACCURACY)).alias("cuts"))
    found = sketch.collect()
    if len(found) > MOST_GROUPS:
        raise ValueError(f"quantiles of {len(found)} groups were asked for; {MOST_GROUPS} is the limit")
    cuts = F.broadcast(long.sparkSession.createDataFrame(found, sketch.schema))

    placed = rows.join(cuts, groups).select(
        *groups, "x", F.size(F.filter("cuts", lambda cut: cut < F.col("x"))).alias("range"))
    lower = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy(*groups, "range").agg(F.count("x").alias("size"))
             .withColumn("before", F.coalesce(F.sum("size").over(lower), F.lit(0))))
    places = F.array(*(F.lit(float(p)) * (F.col("n") - 1) for p in probs))
    ranks = F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(F.floor(at), F.ceil(at)))))
    # At most two ranges are wanted for each quantile of a group.
    wanted = (sizes.join(cuts, groups)
              .select(*groups, "range", "before", F.filter(ranks, lambda rank: (rank >= F.col("before")) & (
                  rank < F.col("before") + F.col("size"))).alias("ranks"))
              .where("size(ranks) > 0"))

    smaller = Window.partitionBy(*groups, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    values = (placed.join(F.broadcast(wanted), [*groups, "range"])
              .groupBy(*groups, "range", "before", "ranks", "x").agg(F.count("x").alias("copies"))
              .withColumn("first", F.col("before") + F.coalesce(F.sum("copies").over(smaller), F.lit(0)))
              .select(*groups, "x", F.explode(F.filter("ranks", lambda rank: (rank >= F.col("first")) & (
                  rank < F.col("first") + F.col("copies")))).alias("rank"))
              .groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("rank", "x"))).alias("at")))

    def between(place):
        low, high = F.element_at("at", F.floor(place)), F.element_at("at", F.ceil(place))
        return F.when(low == high, low).otherwise(
            (F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return values.join(cuts, groups).select(*groups, F.transform(places, between).alias(name))
