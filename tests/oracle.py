"""Compare a Spark result with the same result stated in DuckDB SQL.

The SQL runs over views named after the tables of a data folder.  Rows are
matched after sorting on the key columns (or on every column when there is
no key); doubles compare with a relative tolerance, timestamps as UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("payments", "model_scores", "category_codes", "fraud_reports", "documents")


def duck_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple, digits: int = 6):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.{digits}g}")))
        elif isinstance(v, (int,)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_matches(actual, sql: str, data_dir: str, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Assert that the Spark DataFrame ``actual`` equals the DuckDB result of ``sql``."""
    expected = duck_result(sql, data_dir)
    got = actual.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    order = key or cols
    idx = [cols.index(c) for c in order]
    g = sorted(_rows(got, cols), key=lambda r: [_sort_key((r[i],)) for i in idx])
    e = sorted(_rows(expected, cols), key=lambda r: [_sort_key((r[i],)) for i in idx])
    bad = []
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if not _close(a, b, rel):
                bad.append((c, a, b, dict(zip(cols, rg))))
                break
        if len(bad) >= 5:
            break
    assert not bad, f"mismatches: {bad}"
