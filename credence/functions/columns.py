"""Column-to-column building blocks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Missing values follow SQL rules unless a function says
otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(a, b) -> Column:
    """a / b as double; null when either side is null or b is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def ieee_ratio(a, b) -> Column:
    """a / b with IEEE signs: x/0 is +inf or -inf by the sign of x.

    0/0 and null operands give null.
    """
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (F.when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))
             .otherwise(F.try_divide(a, b)))


def flag(predicate: Column) -> Column:
    """0/1 flag; a predicate on a missing value counts as false."""
    return F.coalesce(predicate, F.lit(False)).cast("int")


def missing_flag(c) -> Column:
    return _c(c).isNull().cast("int")


def finite_or_null(c) -> Column:
    """Keeps finite values; +inf, -inf and NaN become null."""
    c = _c(c)
    return F.when((c > -INF) & (c < INF), c)


def null_if_in(c, tokens) -> Column:
    """Whole-value sentinel nulling; exact and case-sensitive."""
    c = _c(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def _present(cols):
    return [F.when(_c(c).isNotNull(), 1).otherwise(0) for c in cols]


def _count(cols) -> Column:
    return reduce(lambda x, y: x + y, _present(cols))


def row_sum(cols) -> Column:
    """Sum across columns skipping nulls; 0 when all are null."""
    return reduce(lambda x, y: x + y, [F.coalesce(_c(c).cast("double"), F.lit(0.0)) for c in cols])


def row_mean(cols) -> Column:
    n = _count(cols)
    return F.when(n > 0, row_sum(cols) / n)


def row_std(cols) -> Column:
    """Sample deviation across columns skipping nulls; needs two values."""
    n = _count(cols)
    mean = row_sum(cols) / n
    sq = reduce(lambda x, y: x + y,
                [F.coalesce((_c(c).cast("double") - mean) * (_c(c).cast("double") - mean),
                            F.lit(0.0)) for c in cols])
    return F.when(n >= 2, F.sqrt(sq / (n - 1)))


def row_min(cols) -> Column:
    return F.least(*[_c(c) for c in cols])


def row_max(cols) -> Column:
    return F.greatest(*[_c(c) for c in cols])


def days_to_years_trunc(days) -> Column:
    """-trunc(days / 365): age in whole years from a negative day offset."""
    return -((_c(days).cast("double") / 365.0).cast("long"))


def days_to_years_floor(days) -> Column:
    return F.floor(_c(days).cast("double") / 365.0).cast("long")


def category_cross(a, b, sep: str = "_") -> Column:
    """a + sep + b; null if either side is null (unlike concat_ws)."""
    return F.concat(_c(a), F.lit(sep), _c(b))
