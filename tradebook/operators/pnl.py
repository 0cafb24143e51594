"""Cash P&L aggregates over silver trades.

P&L here is net cash flow: no lot matching and no market prices. Two sign
conventions are in use and both are deliberate:

* by instrument (:func:`pnl_by_symbol`), ``net_pnl`` = sell - buy notional;
* by trader and by asset class (:func:`pnl_by_trader`, :func:`pnl_summary`),
  ``net_pnl`` = buy - sell notional, the sum of each trade's gross P&L.

Each table is one hash aggregation with conditional sums, so Spark combines
map-side before the shuffle and a hot instrument costs no more than any other.
Sums are exact decimals; an empty sum is 0. ``trade_count`` counts rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSTRUMENT_KEYS = ("symbol", "asset_class", "currency")


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,8)"))


def _side_sum(side: str, value: str) -> Column:
    return _sum_or_zero(F.when(F.col("side") == side, F.col(value)))


def _net(plus: str) -> Column:
    """Notional of one side less that of the other, summed row by row so that no decimal place is lost."""
    return _sum_or_zero(F.when(F.col("side") == plus, F.col("notional")).otherwise(-F.col("notional")))


def pnl_by_symbol(silver: DataFrame, by: Iterable[str] = (), extra: Iterable[Column] = ()) -> DataFrame:
    """Per instrument: buy, sell and total notional, net P&L (sell - buy), trade count, and any ``extra`` aggregates."""
    keys = [*by, *INSTRUMENT_KEYS]
    return silver.groupBy(*keys).agg(
        _side_sum("Buy", "notional").alias("buy_notional"),
        _side_sum("Sell", "notional").alias("sell_notional"),
        _sum_or_zero(F.col("notional")).alias("total_notional"),
        _net("Sell").alias("net_pnl"),
        F.count(F.lit(1)).alias("trade_count"),
        *extra,
    )


def _buy_minus_sell(keys: list[str], silver: DataFrame) -> DataFrame:
    return silver.groupBy(*keys).agg(
        _sum_or_zero(F.col("notional")).alias("total_notional"),
        _net("Buy").alias("net_pnl"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def pnl_by_trader(silver: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Per trader: total notional, net P&L (buy - sell), trade count. Currencies are added as plain numbers."""
    return _buy_minus_sell([*by, "trader"], silver)


def pnl_by_trader_currency(silver: DataFrame) -> DataFrame:
    """Per trader and currency: total notional, net P&L (buy - sell), trade count."""
    return _buy_minus_sell(["trader", "currency"], silver)


def counterparty_exposure(silver: DataFrame) -> DataFrame:
    """Per counterparty and currency: gross notional (absolute values), net cash flow (sell - buy), trade count.

    A credit desk holds the gross notional against its limits.
    """
    return silver.groupBy("counterparty", "currency").agg(
        _sum_or_zero(F.abs("notional")).alias("gross_notional"),
        _net("Sell").alias("net_cash_flow"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def pnl_summary(silver: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Per asset class and currency: total notional, net P&L (buy - sell), trade count."""
    return _buy_minus_sell([*by, "asset_class", "currency"], silver)


def daily_pnl_by_symbol(silver: DataFrame) -> DataFrame:
    """:func:`pnl_by_symbol` split by trade date (a null date is a group of its own)."""
    return pnl_by_symbol(silver, by=["trade_date"]).drop("total_notional")
