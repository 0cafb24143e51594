"""Cleaning of valid rows into the typed silver trade table.

Strings are trimmed of Unicode white space (case kept; ``side`` title-cased),
quantity becomes a whole number, price an exact decimal with 8 places, dates
calendar days (null when the text is not a date), ``notional`` the exact
product of quantity and price, and ``ingested_at`` one instant shared by the
whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from tradebook.columns import FILE_COLUMN, ROW_COLUMN, TRADE_COLUMNS
from tradebook.functions.numbers import WHOLE_QUANTITY_TYPE, notional
from tradebook.functions.text import strip
from tradebook.operators.validate import PARSED_COLUMNS, with_parsed

def run_instant(now: dt.datetime | None = None) -> dt.datetime:
    """The ingestion instant of a run, in UTC."""
    return (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)


def clean_trades(valid: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Typed silver rows from validated (valid) bronze rows.

    Price and notional stay exact decimals here; reports cast them to double.
    """
    df = with_parsed(valid)
    instant = run_instant(ingested_at)
    out: list[Column] = []
    for c in (FILE_COLUMN, ROW_COLUMN):
        if c in df.columns:
            out.append(F.col(c))
    for c in TRADE_COLUMNS:
        if c == "trade_date":
            out.append(F.col("_trade_ts").cast("date").alias(c))
        elif c == "settlement_date":
            out.append(F.col("_settle_ts").cast("date").alias(c))
        elif c == "quantity":
            out.append(F.col("_qty").cast(WHOLE_QUANTITY_TYPE).cast("bigint").alias(c))
        elif c == "price":
            out.append(F.col("_px").alias(c))
        elif c == "side":
            out.append(F.initcap(strip(c)).alias(c))
        else:
            out.append(strip(c).alias(c))
    skip = {FILE_COLUMN, ROW_COLUMN, *TRADE_COLUMNS, *PARSED_COLUMNS}
    for field in df.schema.fields:
        if field.name in skip or field.name.startswith("_"):
            continue
        if isinstance(field.dataType, StringType):
            out.append(strip(field.name).alias(field.name))
        else:
            out.append(F.col(field.name))
    out.append(notional(F.col("_qty"), F.col("_px")).alias("notional"))
    out.append(F.lit(instant).cast("timestamp").alias("ingested_at"))
    return df.select(*out)


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for reports."""
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])


def with_trade_pnl(silver: DataFrame) -> DataFrame:
    """Signed cash flow per trade: ``gross_pnl`` is +notional for a buy and
    -notional for a sell (null otherwise); ``signed_quantity`` likewise."""
    buy = F.col("side") == "Buy"
    sell = F.col("side") == "Sell"
    return silver.withColumns({
        "gross_pnl": F.when(buy, F.col("notional")).when(sell, -F.col("notional")),
        "signed_quantity": F.when(buy, F.col("quantity")).when(sell, -F.col("quantity")),
    })

