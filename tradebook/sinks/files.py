"""Parquet writers for the layers.

Tables keyed by landing file are partitioned by ``source_file``; a rerun of a
file replaces exactly that file's partition. Before a partitioned write the
rows are rebalanced on ``source_file``: each task then holds a few files
instead of a slice of every file (so there is no flood of small files), and
AQE splits a file that holds a large share of the rows over several tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradebook.columns import FILE_COLUMN
from tradebook.operators.joins import lookup_join

# Hidden directory holding an empty file with the schema of the table, which one without rows takes from there.
SCHEMA_DIR = "_schema"

# Hidden directory naming the files that later runs replaced, with the run of each; and the run that wrote a row.
# Runs are named by their time, so later ones sort behind.
REPLACED_DIR = "_replaced"
RUN_COLUMN = "_run"
REPLACED_SCHEMA = f"{FILE_COLUMN} string, run string"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write (by default replace) a dataset directory; an empty frame still writes its schema."""
    df.write.mode(mode).parquet(path)
    return path


def write_by_file(df: DataFrame, path: str, files: Iterable[str] | None = None, rebalance: bool = True,
                  metrics: Mapping[str, Column] | None = None) -> dict[str, int]:
    """Write rows partitioned by ``source_file``, replacing the whole table or only ``files``.

    Without ``files`` the rows are the whole table: partitions of an earlier
    run go, also those of files that have no rows any more. With ``files``,
    dynamic overwrite replaces the partitions that receive rows. The files are
    also listed beside the table, with this run; :func:`read_by_file` skips what older runs
    wrote for them, so a file without rows takes no write of its own. Rows
    read from a table already partitioned by file need no ``rebalance``:
    each of their splits holds one file's rows.

    ``metrics`` are aggregates over the rows, taken while they are written and returned by name.
    They are observed behind the last exchange, where a task run again isn't counted twice.
    """
    spark = df.sparkSession
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    rows = df.hint("rebalance", FILE_COLUMN) if rebalance else df
    observation = Observation()
    if metrics:
        rows = rows.observe(observation, *[value.alias(name) for name, value in metrics.items()])
    (rows.withColumn(RUN_COLUMN, F.lit(run)).write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if files is None else "dynamic")
        .partitionBy(FILE_COLUMN)
        .parquet(path))
    if files is not None:
        listed = spark.createDataFrame([(name, run) for name in files], REPLACED_SCHEMA)
        listed.coalesce(1).write.mode("append").parquet(f"{path}/{REPLACED_DIR}")
    # Written whether or not there are rows: to find out, all folders of the table would have to be listed.
    columns = df.withColumn(RUN_COLUMN, F.lit(run)).schema
    spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(f"{path}/{SCHEMA_DIR}")
    return {name: value or 0 for name, value in observation.get.items()} if metrics else {}


def read_by_file(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_by_file`, with ``source_file`` back as a column.

    A table with no rows has no data files to take a schema from; its schema
    is then read from the empty file kept in ``_schema`` (a directory name
    Spark's file listing skips).
    """
    try:
        rows = spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.read.parquet(f"{path}/{SCHEMA_DIR}").drop(RUN_COLUMN)
    try:
        replaced = spark.read.schema(REPLACED_SCHEMA).parquet(f"{path}/{REPLACED_DIR}")
    except AnalysisException:
        return rows.drop(RUN_COLUMN)
    latest = replaced.groupBy(FILE_COLUMN).agg(F.max("run").alias("_latest"))
    current = lookup_join(rows, latest, [FILE_COLUMN]).where(F.col("_latest").isNull() | (F.col(RUN_COLUMN) >= F.col("_latest")))
    return current.select(*[c for c in rows.columns if c != RUN_COLUMN])
