"""The trading book: silver trades summed up once, small enough to build every gold table from.

The book has one row per instrument and trader. The P&L and position tables
are sums over it, so the trades are read once however many tables are wanted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.operators.pnl import INSTRUMENT_KEYS, pnl_by_symbol
from tradebook.operators.positions import bought_and_sold

LATEST = "latest_trade_date"


def trading_book(silver: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Per instrument and trader (and ``by``): notional, net P&L (sell - buy), quantities, trade count, latest date."""
    return pnl_by_symbol(silver, by=[*by, "trader"], extra=[*bought_and_sold(), F.max("trade_date").alias(LATEST)])


def gold_from_book(book: DataFrame, as_of_date: dt.date | None = None, by: Iterable[str] = ()) -> dict[str, DataFrame]:
    """The five gold tables, by name, as sums over a stored ``book``.

    The snapshot is dated ``as_of_date``, by default the latest trade date of the book or of each ``by`` group.
    """
    by = list(by)
    flipped = book.withColumn("net_pnl", -F.col("net_pnl"))

    def sums(rows: DataFrame, keys: Iterable[str], *columns: str) -> DataFrame:
        return rows.groupBy(*by, *keys).agg(*[F.sum(c).alias(c) for c in (*columns, "trade_count")])

    net = sums(book, INSTRUMENT_KEYS, "buy_qty", "sell_qty").select(
        *by, *INSTRUMENT_KEYS, "buy_qty", "sell_qty", (F.col("buy_qty") - F.col("sell_qty")).alias("net_position"),
        "trade_count")
    if as_of_date is not None:
        snapshot = net.withColumn("as_of_date", F.lit(as_of_date).cast("date"))
    else:
        latest = book.groupBy(*by).agg(F.max(LATEST).cast("date").alias("as_of_date"))
        snapshot = net.join(latest, by, "left") if by else net.crossJoin(F.broadcast(latest))
    return {
        "pnl_by_symbol": sums(book, INSTRUMENT_KEYS, "buy_notional", "sell_notional", "total_notional", "net_pnl"),
        "pnl_by_trader": sums(flipped, ["trader"], "total_notional", "net_pnl"),
        "pnl_summary": sums(flipped, ["asset_class", "currency"], "total_notional", "net_pnl"),
        "net_positions": net,
        "position_snapshot": snapshot,
    }
