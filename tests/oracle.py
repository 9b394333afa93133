"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "stations", "weather_hourly", "pollution_hourly", "weather_responses", "pollution_responses",
    "daily_features", "model_versions",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-6):
    """Returns None when equal as multisets of rows (doubles to ``tol``), else a message."""
    cols = spark_df.columns
    s_rows = normalise([tuple(r) for r in spark_df.collect()])
    rel = con.sql(sql)
    d_cols = rel.columns
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        d_rows = normalise(con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    else:
        d_rows = normalise(rel.fetchall())
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if len(a) != len(b) or not all(close(x, y, tol) for x, y in zip(a, b)):
            return f"row {i} differs: spark {a} duckdb {b}"
    return None
