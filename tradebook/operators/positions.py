"""Position aggregates over silver trades.

Net position is bought minus sold quantity. Flat positions are kept. Average
prices are quantity-weighted and read ``price``, never ``notional``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.operators.pnl import INSTRUMENT_KEYS
from tradebook.session import checkpoint_root


def _qty_sum(side: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("quantity"))), F.lit(0).cast("bigint"))


def bought_and_sold() -> list[Column]:
    """Aggregates for the bought and the sold quantity."""
    return [_qty_sum("Buy").alias("buy_qty"), _qty_sum("Sell").alias("sell_qty")]


def _weighted_price(side: str) -> Column:
    """sum(quantity x price) / sum(quantity) over one side; null when that side has no trades.

    Both sums are exact; they are turned into doubles just before dividing.
    """
    is_side = F.col("side") == side
    value = F.sum(F.when(is_side, F.col("quantity").cast("decimal(18,0)") * F.col("price")))
    qty = F.sum(F.when(is_side, F.col("quantity")))
    return F.try_divide(value.cast("double"), qty.cast("double"))


def positions_by_trader(silver: DataFrame) -> DataFrame:
    """Per instrument and trader: bought, sold and net quantity, weighted prices, trade count."""
    keys = [*INSTRUMENT_KEYS, "trader"]
    agg = silver.groupBy(*keys).agg(
        *bought_and_sold(),
        _weighted_price("Buy").alias("avg_buy_price"),
        _weighted_price("Sell").alias("avg_sell_price"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return agg.select(
        *keys, "buy_qty", "sell_qty", (F.col("buy_qty") - F.col("sell_qty")).alias("net_position"),
        "avg_buy_price", "avg_sell_price", "trade_count",
    )


def net_positions(silver: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Per instrument across traders: bought, sold and net quantity, trade count.

    Aggregated straight from silver: Spark's partial and final aggregation
    already gives the two-level sum, with no per-trader table in between.
    """
    keys = [*by, *INSTRUMENT_KEYS]
    agg = silver.groupBy(*keys).agg(
        *bought_and_sold(),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return agg.select(*keys, "buy_qty", "sell_qty", (F.col("buy_qty") - F.col("sell_qty")).alias("net_position"),
                      "trade_count")


def position_snapshot(silver: DataFrame, as_of_date: dt.date | None = None) -> DataFrame:
    """:func:`net_positions` labelled with ``as_of_date``.

    The date defaults to the latest trade date. It is only a label: later
    trades are not removed; filter silver first for a true point in time.
    """
    if as_of_date is not None:
        return net_positions(silver).withColumn("as_of_date", F.lit(as_of_date).cast("date"))
    # One pass: the same aggregation keeps each instrument's latest date; the
    # result (one row per instrument) is checkpointed and the overall latest
    # date is read from it, so the trades are not aggregated twice.
    checkpoint_root(silver.sparkSession)
    keys = list(INSTRUMENT_KEYS)
    agg = silver.groupBy(*keys).agg(
        *bought_and_sold(),
        F.count(F.lit(1)).alias("trade_count"),
        F.max("trade_date").alias("_latest"),
    ).checkpoint(eager=True)
    latest = agg.agg(F.max("_latest")).collect()[0][0]
    return agg.select(*keys, "buy_qty", "sell_qty", (F.col("buy_qty") - F.col("sell_qty")).alias("net_position"),
                      "trade_count", F.lit(latest).cast("date").alias("as_of_date"))


def _daily_changes(silver: DataFrame) -> DataFrame:
    """Bought less sold quantity (``day_net``) and trade count per instrument and trade date, null dates left out."""
    dated = silver.where(F.col("trade_date").isNotNull())
    return dated.groupBy(*INSTRUMENT_KEYS, "trade_date").agg(
        (_qty_sum("Buy") - _qty_sum("Sell")).alias("day_net"), F.count(F.lit(1)).alias("trade_count"))


def position_history(silver: DataFrame) -> DataFrame:
    """Point-in-time net position per instrument at the end of each trade date.

    Trades are first aggregated to one row per instrument and date, so the
    running-sum window sorts at most one row per calendar day of an
    instrument, however many trades a hot instrument has.
    """
    daily = _daily_changes(silver)
    running = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*INSTRUMENT_KEYS, "trade_date", "day_net",
                        F.sum("day_net").over(running).alias("net_position"), "trade_count")


def stale_positions(silver: DataFrame, min_idle_dates: int = 20) -> DataFrame:
    """Instruments whose net position has not changed for at least ``min_idle_dates`` trade dates.

    Only dates on which anything was traded count. A position that never
    changed (each date's buys equal its sells) has been idle on all of them.
    """
    checkpoint_root(silver.sparkSession)
    daily = _daily_changes(silver).checkpoint(eager=True)
    # One row per calendar day with trades, so a window over all of them is small.
    dates = daily.select("trade_date").distinct()
    dates = dates.select(F.col("trade_date").alias("last_change_date"),
                         (F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
                          - F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("trade_date"))).alias("_since"))
    positions = daily.groupBy(*INSTRUMENT_KEYS).agg(
        F.sum("day_net").alias("net_position"),
        F.max(F.when(F.col("day_net") != 0, F.col("trade_date"))).alias("last_change_date"))
    all_dates = dates.agg(F.count(F.lit(1)).alias("_all"))
    idle = positions.join(dates, "last_change_date", "left").crossJoin(F.broadcast(all_dates))
    return idle.withColumn("idle_dates", F.coalesce("_since", "_all")).where(F.col("idle_dates") >= min_idle_dates) \
        .select(*INSTRUMENT_KEYS, "net_position", "last_change_date", "idle_dates")
