"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ride_lines", "weather_lines", "ride_store")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
                try:
                    v = pd.Timestamp(v)
                    v = v.tz_localize(None) if v.tzinfo is not None else v
                except (TypeError, ValueError):
                    pass
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is not None, str(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got, exp = rows_of(got_pdf), rows_of(expected)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} expected"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
