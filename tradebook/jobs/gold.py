"""Jobs that compute P&L and position tables from the valid trades of the whole feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators import pnl, positions
from tradebook.operators.clean import money_as_double
from tradebook.operators.open_lots import realised_pnl as match_lots
from tradebook.operators.ranking import global_rank, top_k
from tradebook.jobs.inputs import feed_batch


def pnl_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: buy, sell and total notional, net P&L as sell minus buy, trade count."""
    return money_as_double(pnl.pnl_by_symbol(feed_batch(spark, tables_dir).silver))


def pnl_by_trader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader: total notional, net P&L as buy minus sell, trade count."""
    return money_as_double(pnl.pnl_by_trader(feed_batch(spark, tables_dir).silver))


def pnl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset class and currency: total notional, net P&L as buy minus sell, trade count."""
    return money_as_double(pnl.pnl_summary(feed_batch(spark, tables_dir).silver))


def pnl_by_trader_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader and currency, without adding currencies together."""
    return money_as_double(pnl.pnl_by_trader_currency(feed_batch(spark, tables_dir).silver))


def counterparty_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty and currency: gross notional and net cash flow, to check against credit limits."""
    return money_as_double(pnl.counterparty_exposure(feed_batch(spark, tables_dir).silver))


def daily_pnl_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade date and instrument: buy and sell notional, net P&L as sell minus buy."""
    return money_as_double(pnl.daily_pnl_by_symbol(feed_batch(spark, tables_dir).silver))


def positions_by_trader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and trader: quantities, net position and weighted average prices."""
    return positions.positions_by_trader(feed_batch(spark, tables_dir).silver)


def net_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net position per instrument across traders."""
    return positions.net_positions(feed_batch(spark, tables_dir).silver)


def position_snapshot(spark: SparkSession, tables_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    """Net positions labelled with the as-of date (default: the latest trade date)."""
    return positions.position_snapshot(feed_batch(spark, tables_dir).silver, as_of_date)


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net position per instrument at the end of each trade date."""
    return positions.position_history(feed_batch(spark, tables_dir).silver)


def stale_positions(spark: SparkSession, tables_dir: str, min_idle_dates: int = 20) -> DataFrame:
    """Instruments whose net position has not changed for ``min_idle_dates`` trade dates: books nobody is working."""
    return positions.stale_positions(feed_batch(spark, tables_dir).silver, min_idle_dates)


def realised_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: P&L realised by first-in, first-out matching, and the position still open."""
    return match_lots(feed_batch(spark, tables_dir).silver)


def top_pnl_symbols(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k instruments with the largest absolute net P&L (ties by instrument keys)."""
    table = pnl.pnl_by_symbol(feed_batch(spark, tables_dir).silver)
    order = [F.abs("net_pnl").desc(), F.col("symbol"), F.col("asset_class"), F.col("currency")]
    return money_as_double(top_k(table, order, k).select("symbol", "net_pnl", "trade_count"))


def positions_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot position with its place by absolute size."""
    snapshot = positions.position_snapshot(feed_batch(spark, tables_dir).silver)
    order = [F.abs("net_position").desc(), F.col("symbol"), F.col("asset_class"), F.col("currency")]
    ranked = global_rank(snapshot, order, "position_rank")
    return ranked.select("symbol", "net_position", "as_of_date", "position_rank")
