"""Comparing a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["electronic_orders", "appliance_orders", "user_changes", "product_changes", "json_log",
          "acting_events", "db_users", "console_lines", "schema_versions"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if v is pd.NaT:
        return None
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False):
        rows.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None
                          for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def diff(spark_df, duck_df: pd.DataFrame) -> tuple[int, int, list]:
    """(spark rows, duck rows, first differing rows) after normalising both."""
    cols = list(spark_df.columns)
    a = normalise(spark_rows(spark_df), cols)
    b = normalise(duck_df, cols)
    sa, sb = set(a), set(b)
    bad = sorted(sa ^ sb, key=str)[:5]
    if len(a) != len(b) and not bad:
        bad = ["row counts differ"]
    return len(a), len(b), bad
