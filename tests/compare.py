"""Comparing a Spark result with an expected pandas frame, order-free, with float tolerance."""

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("disaster_events", "forecast_payloads", "state_climate", "weather_observations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (dt.date, dt.datetime, pd.Timestamp)):
        value = pd.Timestamp(value)
        return value if value.tzinfo is None else value.tz_convert("UTC").tz_localize(None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    return value


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9):
    columns = list(columns or expected.columns)
    a = sorted(rows_of(actual, columns), key=_key)
    b = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"\n{columns}\n{ra}\n{rb}"
