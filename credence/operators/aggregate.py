"""Grouped statistics: rollups of many features, latest values and category
shares.

Rollups shuffle rows, not hundreds of partial statistics for each applicant, and
share an applicant with very many rows among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.sql import ident, literal
from credence.operators.group_statistics import Statistic, key_statistics

ROLLUP_STATS = ["MIN", "MAX", "MEAN", "VAR", "SUM"]


def statistic_cells(features, result: str = "{}") -> list[tuple[str, str, Statistic]]:
    """Feature, name and definition of ``ROLLUP_STATS`` of each feature.

    ``features`` maps a name to SQL text, or is a list of column names.  VAR is
    the sample variance (null below two values); SUM of no values is 0.
    ``result`` changes each statistic, for example to null infinities.
    """
    items = features.items() if isinstance(features, dict) else ((f, ident(f)) for f in features)
    return [(name, stat, Statistic(stat, text, result=result)) for name, text in items for stat in ROLLUP_STATS]


def rollup_cells(df: DataFrame, key: str, cells, name: str = "cells", rows: DataFrame | None = None) -> DataFrame:
    """One row per key with the statistics of ``cells`` in one array of doubles.

    Names are not repeated on every row, so a thousand statistics of a key take
    little more room than their values.  ``rows`` may be a table with as many rows
    of each key that is easier to count.
    """
    return key_statistics(df, key, [statistic for _, _, statistic in cells], name, rows)


def unpacked(df: DataFrame, ids, column: str, labels: dict[str, list[str]], value: str = "value") -> DataFrame:
    """One row per place of an array column: (ids..., labels..., value).

    ``labels`` gives each new column its text for every place.
    """
    names = [f"element_at(array({', '.join(map(literal, texts))}), __place + 1) AS {ident(name)}"
             for name, texts in labels.items()]
    ids = [ident(i) for i in ids]
    return (df.selectExpr(*ids, f"posexplode({column}) AS (__place, __value)")
            .selectExpr(*ids, *names, f"__value AS {ident(value)}"))


def rollup_rows(packed: DataFrame, key: str, cells) -> DataFrame:
    """The long form (key, feature, stat, value) of ``rollup_cells``."""
    return unpacked(packed, [key], "cells", {"feature": [f for f, *_ in cells], "stat": [s for _, s, _ in cells]})


def last_value(column: str, order_cols) -> Column:
    """Value of ``column`` at the greatest order among rows where it is
    non-null (pandas' groupby ``last``), as a partial-aggregatable max_by."""
    order = F.struct(*[F.col(o) for o in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), order))


def first_value(column: str, order_cols) -> Column:
    order = F.struct(*[F.col(o) for o in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), order))


def latest_snapshot(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Latest known state per key: each column's last non-null value by
    ``order_col``; columns of one row may come from different months."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    return df.groupBy(*keys).agg(F.max(order_col).alias(order_col),
                                 *[last_value(c, [order_col]).alias(c) for c in others]) \
             .select(*keys, order_col, *others)


def share_of(column: str, value) -> Column:
    """Share of rows whose value equals ``value`` exactly (None = missing)."""
    c = F.col(column)
    hit = c.isNull() if value is None else c.eqNullSafe(F.lit(value))
    return F.avg(hit.cast("int"))


def distinct_values(df: DataFrame, columns) -> dict[str, list]:
    """Vocabulary of string columns: one distinct job for all of them.

    Only the (column, value) pairs reach the driver; their number is bounded
    by the categories, not by the rows.
    """
    if not columns:
        return {}
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns]))).where(F.col("value").isNotNull()).distinct()
    out = {c: [] for c in columns}
    for row in pairs.collect():
        out[row["column"]].append(row["value"])
    for c in out:
        out[c].sort()
    return out


def mode_value(column: str) -> Column:
    """Most frequent non-null value; ties go to the smallest value."""
    return F.mode(F.col(column), True)
