"""Comparing a Spark result with a pandas frame as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stored_bars", "symbols", "polygon_payloads", "schwab_payloads", "trades", "forecasts",
          "attributions"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9,
                     abs_: float = 1e-9) -> None:
    cols = list(want.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(rows_of(got, cols), key=lambda r: repr([r[cols.index(k)] for k in key]))
    w = sorted(rows_of(want, cols), key=lambda r: repr([r[cols.index(k)] for k in key]))
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, rel, abs_) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
