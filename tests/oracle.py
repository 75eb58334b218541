"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("series_fetches", "price_bars", "series_catalog", "indicator_rules", "regime_labels", "curve_tenors",
          "regime_expectations")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not hasattr(v, "item"):
        return _norm(v.tolist())
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0:
        return _norm(v.tolist())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = v.isoformat().replace("T", " ")
        return text[:10] if text[10:].strip(" :0") == "" else text
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = []
    for rec in df[cols].itertuples(index=False, name=None):
        rows.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, cols: list[str] | None = None) -> list[str]:
    """Return a list of differences (empty when both sides agree)."""
    cols = cols or spark_df.columns
    left = normalise(spark_df.select(*cols).toPandas(), cols)
    right = normalise(con.execute(sql).df(), cols)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} sql={len(right)}")
    ls, rs = set(left), set(right)
    for r in sorted(ls - rs, key=str)[:5]:
        problems.append(f"only in spark: {r}")
    for r in sorted(rs - ls, key=str)[:5]:
        problems.append(f"only in sql: {r}")
    return problems
