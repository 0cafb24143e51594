"""Realised P&L by first-in, first-out matching.

The first unit bought is matched with the first unit sold, the second with the
second, and so on, whichever came first. What stays open is then the last units
of the side that traded more, and the rest follows from sums. The last units
are found in ever smaller groups: whole trade dates, then the files of one
date, then the trades of one file. An instrument with very many trades is so
never sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.columns import FILE_COLUMN, ROW_COLUMN
from tradebook.operators.joins import lookup_join
from tradebook.operators.pnl import INSTRUMENT_KEYS, pnl_by_symbol
from tradebook.operators.positions import bought_and_sold
from tradebook.session import checkpoint_root

# Day number that orders trades without a date after all others.
NO_DATE = 2**31 - 1


def _open_value(trades: DataFrame, wanted: DataFrame) -> DataFrame:
    """``open_value`` per instrument: what its last ``wanted`` units on ``side`` were traded for."""
    keys = [*INSTRUMENT_KEYS, "side"]
    parts = []
    for level in ("day", FILE_COLUMN, ROW_COLUMN):
        groups = lookup_join(trades, wanted, keys, "inner").groupBy(*keys, level).agg(
            F.sum("quantity").alias("_units"), F.sum("notional").alias("_value"), F.max("price").alias("_price"),
            F.first("wanted").alias("wanted"))
        later = Window.partitionBy(*keys).orderBy(F.desc(level)).rowsBetween(Window.unboundedPreceding, -1)
        groups = groups.withColumn("wanted", F.col("wanted") - F.coalesce(F.sum("_units").over(later), F.lit(0)))
        groups = groups.where("wanted > 0")
        parts.append(groups.where("_units <= wanted").select(*INSTRUMENT_KEYS, F.col("_value").alias("open_value")))
        keys = [*keys, level]
        wanted = groups.where("_units > wanted").select(*keys, "wanted", "_price")
    # One trade is left of which only some units are open.
    parts.append(wanted.select(*INSTRUMENT_KEYS, (F.col("wanted").cast("decimal(18,0)") * F.col("_price"))
                               .cast("decimal(38,8)").alias("open_value")))
    return reduce(DataFrame.unionByName, parts).groupBy(*INSTRUMENT_KEYS).agg(F.sum("open_value").alias("open_value"))


def realised_pnl(silver: DataFrame) -> DataFrame:
    """Per instrument: matched quantity, realised P&L, and the open position with its average price.

    Trades are taken by trade date (unknown dates last), file and row. The
    average price is null when nothing is open. Sums are exact until the end.
    """
    checkpoint_root(silver.sparkSession)
    trades = silver.select(
        *INSTRUMENT_KEYS, "side", "quantity", "price", "notional", FILE_COLUMN, ROW_COLUMN,
        F.coalesce(F.unix_date("trade_date"), F.lit(NO_DATE)).alias("day")).checkpoint(eager=True)
    totals = pnl_by_symbol(trades, extra=bought_and_sold()).withColumn("open_qty", F.col("buy_qty") - F.col("sell_qty"))
    wanted = totals.where("open_qty <> 0").select(
        *INSTRUMENT_KEYS, F.when(F.col("open_qty") > 0, "Buy").otherwise("Sell").alias("side"),
        F.abs("open_qty").alias("wanted"))
    joined = lookup_join(totals, _open_value(trades, wanted), list(INSTRUMENT_KEYS))
    open_value = F.coalesce("open_value", F.lit(0).cast("decimal(38,8)"))
    realised = F.when(F.col("open_qty") < 0, F.col("net_pnl").cast("decimal(37,8)") - open_value.cast("decimal(37,8)")) \
        .otherwise(F.col("net_pnl").cast("decimal(37,8)") + open_value.cast("decimal(37,8)"))
    return joined.select(
        *INSTRUMENT_KEYS, F.least("buy_qty", "sell_qty").alias("matched_qty"),
        realised.cast("double").alias("realised_pnl"), "open_qty",
        F.try_divide(F.col("open_value").cast("double"), F.abs("open_qty").cast("double")).alias("open_avg_price"),
        "trade_count")
