"""Ordered per-group features: changes from the previous row, trailing
means and running totals.

Every window is partitioned by a loan or card key and ordered by a total
order (ties broken by further columns), so the result does not depend on
file order.  Loans are bounded by their schedule, so a heavy applicant is
spread over many window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def ordered(partition, order) -> Window:
    part = [partition] if isinstance(partition, str) else list(partition)
    return Window.partitionBy(*part).orderBy(*order)


def change_from_previous(column: str, w: Window) -> Column:
    """Difference to the previous row; 0 on the first row or if either side
    is missing."""
    return F.coalesce(F.col(column) - F.lag(column).over(w), F.lit(0.0))


def increased(column: str, w: Window) -> Column:
    """1 if the value is greater than on the previous row, else 0."""
    return F.coalesce(F.col(column) > F.lag(column).over(w), F.lit(False)).cast("int")


def trailing_mean(column: str, w: Window, n: int, fill=None) -> Column:
    """Mean of this and the n-1 previous rows, defined only when all n rows
    exist and are non-null (pandas ``rolling(n).mean()``)."""
    frame = w.rowsBetween(-(n - 1), 0)
    full = F.count(column).over(frame) == n
    value = F.when(full, F.avg(column).over(frame))
    return F.coalesce(value, F.lit(fill)) if fill is not None else value


def running_total(column: str, w: Window, fill=None) -> Column:
    """Sum up to this row; missing on a missing row (then ``fill``)."""
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col(column).isNotNull(), F.sum(column).over(frame))
    return F.coalesce(value, F.lit(fill)) if fill is not None else value
