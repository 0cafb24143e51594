"""Jobs over the desk database's trade table.

The table is read here from its Parquet copy and rendered as text exactly as
:func:`tradebook.sources.database.read_trades_as_text` renders rows read
through JDBC, so validation sees the same bronze text either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.plans.desk import desk_batch, desk_rejections as rejections_of, publish_summary
from tradebook.sources.database import render_as_text
from tradebook.jobs.inputs import read_table


def _desk_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_as_text(read_table(spark, tables_dir, "desk_trades"))


def scan_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every desk trade with every column as text."""
    return _desk_text(spark, tables_dir)


def desk_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desk trades that fail validation, with their reasons."""
    return rejections_of(desk_batch(_desk_text(spark, tables_dir)))


def database_round_trip(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """The P&L summary of the valid desk trades (written to the database when ``url`` is given)."""
    return publish_summary(desk_batch(_desk_text(spark, tables_dir)), url)
