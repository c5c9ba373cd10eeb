"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("agent", "collector", "registry_record", "lookup_response", "target_link")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df_pandas: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in df_pandas[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    out = Counter()
    for r in df.collect():
        out[tuple(_norm(r[c]) for c in cols)] += 1
    return cols, out


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return ``None`` when equal, else a short description of the difference."""
    cols, got = spark_rows(spark_df)
    want_df = con.sql(sql).df()
    missing = [c for c in cols if c not in want_df.columns]
    if missing:
        return f"columns missing from SQL result: {missing}"
    want = rows_of(want_df, cols)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    lost = list((want - got).items())[:limit]
    return f"spark {sum(got.values())} rows, sql {sum(want.values())}; only spark: {extra}; only sql: {lost}"
