"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "employees", "attendance", "holidays", "settings", "leaves", "advance_payments", "payouts",
    "punches", "punch_devices", "login_attempts", "payout_requests", "status_changes", "staff_requests",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns=None) -> tuple[list[str], list[tuple]]:
    cols = columns or sdf.columns
    recs = [tuple(_norm(r[c]) for c in cols) for r in sdf.select(*cols).collect()]
    return cols, sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(sdf, folder: str, sql: str, columns=None) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, left = spark_rows(sdf, columns)
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    recs = cur.fetchall()
    idx = [names.index(c) for c in cols]
    right = sorted(
        (tuple(_norm(r[i]) for i in idx) for r in recs), key=lambda r: tuple((x is None, str(x)) for x in r)
    )
    problems = []
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} duckdb={len(right)}")
    only_left = set(left) - set(right)
    only_right = set(right) - set(left)
    for r in list(only_left)[:5]:
        problems.append(f"only spark: {r}")
    for r in list(only_right)[:5]:
        problems.append(f"only duckdb: {r}")
    return problems
