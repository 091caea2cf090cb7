"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("catalogue", "shop_orders", "rec_requests", "documents")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def norm(v, places: int = 6):
    """A comparable, hashable form: doubles rounded, times as UTC microseconds, arrays as tuples."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, places) for x in v)
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        r = round(f, places) + 0.0
        return int(r) if r.is_integer() and abs(r) < 2**53 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dt.date):
        return pd.Timestamp(v).value // 1000
    return v


def rows_of(df: pd.DataFrame, columns, places: int = 6) -> list[tuple]:
    out = [tuple(norm(x, places) for x in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def spark_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_matches(spark_df, sql: str, data_dir: str, places: int = 6, columns=None) -> int:
    """Assert equal rows (as multisets, doubles rounded); return the row count."""
    got = spark_pandas(spark_df)
    exp = duck(sql, data_dir)
    columns = list(columns or spark_df.columns)
    missing = [c for c in columns if c not in exp.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a, b = rows_of(got, columns, places), rows_of(exp, columns, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} of {len(a)} rows differ, first: {diffs[:3]}"
    return len(a)
