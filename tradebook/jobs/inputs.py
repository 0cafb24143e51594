"""Loading the input tables of a jobs folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradebook.plans.batch import TradeBatch
from tradebook.sources.bronze import read_bronze_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed lines of every landing CSV file, as the bronze table."""
    return read_bronze_table(spark, table_path(tables_dir, "feed_rows"))


def feed_batch(spark: SparkSession, tables_dir: str, *, per_file: bool = False,
               ingested_at: dt.datetime | None = None) -> TradeBatch:
    """All landing rows as one batch (or, with ``per_file``, each file its own batch)."""
    return TradeBatch(feed(spark, tables_dir), per_file=per_file, ingested_at=ingested_at)
