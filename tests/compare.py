"""Compare a Spark job's result with expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUT_TABLES = ("feed_rows", "landing_files", "run_history", "workbook_cells", "desk_trades")


def duckdb_result(tables_dir: str, query: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(query).df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if type(v).__name__ == "date":
        v = datetime.datetime(v.year, v.month, v.day)
    if type(v).__name__ == "Decimal":
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if type(a).__name__ in ("datetime", "date") or type(b).__name__ in ("datetime", "date"):
        return str(a)[:26] == str(b)[:26]
    return a == b


def assert_same(result: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Same columns and the same rows (as a multiset unless ``ordered``); floats compared with ``rel``."""
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"rows differ:\n  spark:  {ra}\n  duckdb: {rb}"
