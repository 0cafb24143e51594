"""The bronze trade table: raw text rows with their file and line.

Every reader in :mod:`tradebook.sources` ends in :func:`conform_bronze`, so the
validation layer always sees ``source_file``, ``row_no``, the thirteen trade
columns and ``notes`` as strings, with any extra columns kept after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.columns import FILE_COLUMN, NOTES_COLUMN, ROW_COLUMN, TRADE_COLUMNS

BRONZE_COLUMNS = (FILE_COLUMN, ROW_COLUMN, *TRADE_COLUMNS, NOTES_COLUMN)


def conform_bronze(df: DataFrame) -> DataFrame:
    """Standard bronze column order and types; absent trade columns become null text.

    Columns are matched by name. Extra columns are kept, as text, after the
    standard ones.
    """
    present = set(df.columns)
    cols = [F.col(FILE_COLUMN).cast("string").alias(FILE_COLUMN), F.col(ROW_COLUMN).cast("bigint").alias(ROW_COLUMN)]
    for name in (*TRADE_COLUMNS, NOTES_COLUMN):
        cols.append((F.col(name) if name in present else F.lit(None)).cast("string").alias(name))
    extras = [F.col(c).cast("string").alias(c) for c in df.columns if c not in BRONZE_COLUMNS]
    return df.select(*cols, *extras)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    A table stored as one large row group scans as a single task, and every
    narrow step after the scan (parsing, rules) would run in that task. Rows
    carry their own identity (file and line), so a round-robin repartition
    changes no result. Inputs with enough splits are returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored bronze table (Parquet), such as the parsed lines of landing files."""
    return conform_bronze(spark.read.parquet(path))
