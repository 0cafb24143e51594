"""Desk database trades through validation and back out as P&L tables.

A database table has no source file; its rows are ordered by an insert
sequence, and an exact copy compares every column but that sequence and the
booking instant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.columns import REJECT_TAGS, TRADE_COLUMNS
from tradebook.functions.formatting import reject_text
from tradebook.operators.pnl import pnl_summary
from tradebook.operators.validate import PRESENCE_COLUMNS, rejected_rows
from tradebook.plans.batch import TradeBatch
from tradebook.sinks.database import write_table

SEQUENCE_COLUMN = "booking_seq"
BOOKED_COLUMN = "booked_at"
ORDER_COLUMN = "_booking_order"


def desk_batch(text_rows: DataFrame, ingested_at: dt.datetime | None = None) -> TradeBatch:
    """A validation batch over desk rows rendered as text, in numeric booking order.

    Every trade column exists in a database table, so no column is ever
    treated as absent.
    """
    cols = [SEQUENCE_COLUMN, *TRADE_COLUMNS, BOOKED_COLUMN]
    bronze = text_rows.select(
        *[F.col(c) if c in text_rows.columns else F.lit(None).cast("string").alias(c) for c in cols],
        F.col(SEQUENCE_COLUMN).cast("bigint").alias(ORDER_COLUMN),
    )
    return TradeBatch(
        bronze,
        order_cols=[ORDER_COLUMN],
        exact_exclude=[SEQUENCE_COLUMN, BOOKED_COLUMN, ORDER_COLUMN],
        presence={c: True for c in PRESENCE_COLUMNS},
        ingested_at=ingested_at,
    )


def desk_rejections(batch: TradeBatch) -> DataFrame:
    """Rejected desk rows: sequence, raw trade id and reason text."""
    return rejected_rows(batch.flagged).select(
        F.col(ORDER_COLUMN).alias(SEQUENCE_COLUMN), "trade_id",
        reject_text(F.col(REJECT_TAGS)).alias("validation_issues"))


def publish_summary(batch: TradeBatch, url: str | None = None, *, table: str = "gold_pnl_summary",
                    schema: str | None = None, mode: str = "overwrite",
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """The P&L summary of the valid desk trades, written back to ``table`` when a URL is given."""
    summary = pnl_summary(batch.silver)
    summary = summary.select(*[F.col(c).cast("double").alias(c) if c in ("total_notional", "net_pnl") else F.col(c)
                               for c in summary.columns])
    if url:
        write_table(summary, url, table, schema=schema, mode=mode, properties=properties)
    return summary
