"""Small hand-built trade rows for tests. All names and values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.sources.bronze import BRONZE_COLUMNS, conform_bronze

GOOD_ROW = {
    "trade_id": "TRD-700",
    "trade_date": "2026-02-11",
    "settlement_date": "2026-05-29",
    "trader": "Wren Sample",
    "counterparty": "Northlake Partners",
    "asset_class": "Equity",
    "symbol": "QZTV",
    "side": "Buy",
    "quantity": "1250",
    "price": "48.2",
    "currency": "CAD",
    "broker": "NLP",
    "status": "Pending",
    "notes": None,
}


def row(n: int, source_file: str = "trades_20260401_tst_000001.csv", **changes) -> dict:
    """A good row numbered ``n`` (its id ``TRD-<n>``) with ``changes`` applied."""
    out = dict(GOOD_ROW, trade_id=f"TRD-{n:03d}", source_file=source_file, row_no=n)
    out.update(changes)
    return out


def bronze(spark: SparkSession, rows: list[dict], drop: tuple[str, ...] = ()) -> DataFrame:
    """A bronze frame from row dicts; columns in ``drop`` are left out (absent from the header)."""
    cols = [c for c in BRONZE_COLUMNS if c not in drop]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols))
    return conform_bronze(df)


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
