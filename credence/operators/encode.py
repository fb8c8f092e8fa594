"""Category encodings: one-hot dummies with a missing-value column.

Fitting a one-hot encoding is one distinct job that returns the vocabulary
(bounded by the number of categories); transforming is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.sql import ident
from credence.operators.aggregate import ROLLUP_STATS, distinct_values, rollup_cells, rollup_rows
from credence.operators.group_statistics import Statistic


def qcol(name: str) -> Column:
    """Reference a column whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def dummy_name(column: str, value) -> str:
    return f"{column}_nan" if value is None else f"{column}_{value}"


def dummy_specs(vocabulary: dict[str, list], nan_column: bool = True):
    """(dummy name, source column, value) for each category, values in
    sorted order, then the missing-value dummy."""
    specs = []
    for column, values in vocabulary.items():
        for v in sorted(values):
            specs.append((dummy_name(column, v), column, v))
        if nan_column:
            specs.append((dummy_name(column, None), column, None))
    return specs


def dummy_expr(column: str, value) -> Column:
    c = qcol(column)
    hit = c.isNull() if value is None else F.coalesce(c == F.lit(value), F.lit(False))
    return hit.cast("int")


def category_cells(vocabulary: dict[str, list], prefix: str = "") -> list[tuple[str, str, Statistic]]:
    """Feature, name and definition of ``ROLLUP_STATS`` of every dummy.

    The dummies are never written out: all their statistics follow from the
    number of rows per key and category.
    """
    cells = []
    for column, values in vocabulary.items():
        text, values = f"CAST({ident(column)} AS STRING)", tuple(sorted(values))
        for place, value in [*enumerate(values), (None, None)]:
            cells += [(prefix + dummy_name(column, value), stat, Statistic(stat, text, values, place))
                      for stat in ROLLUP_STATS]
    return cells


def rollup_categories(df: DataFrame, key: str, vocabulary: dict[str, list], prefix: str = "") -> DataFrame:
    """``ROLLUP_STATS`` of every dummy per key: (key, feature, stat, value)."""
    cells = category_cells(vocabulary, prefix)
    return rollup_rows(rollup_cells(df, key, cells), key, cells)


def fit_one_hot(df: DataFrame, columns) -> dict[str, list]:
    return distinct_values(df, columns)


def one_hot_long(df: DataFrame, keys, vocabulary: dict[str, list]) -> DataFrame:
    """Long form: one row per (keys..., dummy) with its source and 0/1 flag."""
    structs = [F.struct(F.lit(name).alias("dummy"), F.lit(col).alias("source_column"),
                        dummy_expr(col, v).alias("flag"))
               for name, col, v in dummy_specs(vocabulary)]
    return df.select(*keys, F.inline(F.array(*structs)))
