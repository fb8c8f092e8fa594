"""Helpers to write many expressions as SQL text.

Building a few hundred expressions as Python Column objects costs one
round trip to the JVM per operator; one SQL string per expression (or one
``selectExpr`` call for all of them) keeps wide projections cheap to plan.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A SQL literal for a string, number or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def named_struct(fields: dict) -> str:
    return "named_struct(" + ", ".join(f"{literal(k)}, {v}" for k, v in fields.items()) + ")"


def inline_of(structs) -> str:
    return "inline(array(" + ", ".join(structs) + "))"


def project(df, exprs: dict, keep: bool = True):
    """Select columns given as SQL text in one ``selectExpr`` call.

    ``exprs`` maps an output name to SQL; with ``keep`` every other column
    of ``df`` is carried in place and new names are appended.  Building a
    projection of hundreds of columns costs one call per column instead of
    one per operator.
    """
    if keep:
        fields = [(c, exprs.get(c, ident(c))) for c in df.columns]
        fields += [(n, e) for n, e in exprs.items() if n not in df.columns]
    else:
        fields = list(exprs.items())
    if not fields:
        return df
    return df.selectExpr(*[e if e == ident(n) else f"{e} AS {ident(n)}" for n, e in fields])
