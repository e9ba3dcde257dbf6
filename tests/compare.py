"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("bet_activity", "activity_upload", "churn_scores")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if x is None:
        return (0, "", 0.0)
    if isinstance(x, bool):
        return (1, "", float(x))
    if isinstance(x, (int, float)):
        return (1, "", round(float(x), 6))
    return (2, str(x), 0.0)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def mismatches(spark_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, rel: float = 1e-9,
               limit: int = 5) -> list[str]:
    """Human-readable differences (empty when the results agree)."""
    cols = list(spark_pdf.columns)
    if list(expected_pdf.columns) != cols:
        return [f"columns differ: {cols} vs {list(expected_pdf.columns)}"]
    if len(spark_pdf) != len(expected_pdf):
        return [f"row counts differ: {len(spark_pdf)} vs {len(expected_pdf)}"]
    out = []
    for a, b in zip(_rows(spark_pdf, cols), _rows(expected_pdf, cols)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
