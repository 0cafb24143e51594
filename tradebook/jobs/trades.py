"""Jobs over the cleaned valid trades of the whole feed: typing, notional, signed cash flow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.columns import BRONZE_KEY
from tradebook.operators.clean import money_as_double, with_trade_pnl
from tradebook.jobs.inputs import feed_batch


def clean_trades(spark: SparkSession, tables_dir: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """The silver trade table: trimmed text, typed dates and numbers, notional, run instant."""
    silver = feed_batch(spark, tables_dir, ingested_at=ingested_at).silver
    return money_as_double(silver)


def clean_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quantity (whole) and price (8 decimal places) of each valid row."""
    silver = feed_batch(spark, tables_dir).silver
    return money_as_double(silver.select(*BRONZE_KEY, "quantity", "price"))


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade and settlement dates of each valid row; null where the text is not a date."""
    return feed_batch(spark, tables_dir).silver.select(*BRONZE_KEY, "trade_date", "settlement_date")


def derive_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """quantity x price of each valid row, computed exactly, reported as double."""
    return feed_batch(spark, tables_dir).silver.select(*BRONZE_KEY, F.col("notional").cast("double"))


def trade_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid trade's signed cash flow and signed quantity."""
    silver = with_trade_pnl(feed_batch(spark, tables_dir).silver)
    return money_as_double(silver.select(*BRONZE_KEY, "trade_id", "side", "notional", "gross_pnl", "signed_quantity"))
