"""Helpers to compare a Spark result with DuckDB SQL or pandas frames."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["application_train", "application_test", "bureau", "bureau_balance",
          "previous_application", "pos_cash_balance", "installments_payments",
          "credit_card_balance", "credit_register", "instalment_schedule", "payment_receipts"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.bool_, bool)):
        return int(v)
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None,
                        rel=1e-9, abs_tol=1e-9, columns=None):
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual[columns].copy()
    e = expected[columns].copy()
    keys = keys or columns
    a = a.astype(object).where(pd.notna(a), None)
    e = e.astype(object).where(pd.notna(e), None)
    a_rows = sorted((tuple(_norm(v) for v in r) for r in a.itertuples(index=False)),
                    key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                        for x in (r[columns.index(k)] for k in keys)))
    e_rows = sorted((tuple(_norm(v) for v in r) for r in e.itertuples(index=False)),
                    key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                        for x in (r[columns.index(k)] for k in keys)))
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        for col, x, y in zip(columns, ra, re_):
            if x is None and y is None:
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    bad.append((col, ra, re_))
                    break
                fx, fy = float(x), float(y)
                if math.isinf(fx) or math.isinf(fy):
                    if fx != fy:
                        bad.append((col, ra, re_))
                        break
                    continue
                if not math.isclose(fx, fy, rel_tol=rel, abs_tol=abs_tol):
                    bad.append((col, ra, re_))
                    break
            elif x != y:
                bad.append((col, ra, re_))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatches (column, actual, expected):\n" + "\n".join(map(str, bad))
