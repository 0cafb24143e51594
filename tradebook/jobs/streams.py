"""Streaming jobs over tables of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.jobs.inputs import table_path
from tradebook.plans.ledger import RunLedger
from tradebook.session import new_work_dir
from tradebook.streaming.file_stream import LandingStream


def delivered_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late files as a stream: each row is a whole CSV file, offered once."""
    path = table_path(tables_dir, "late_files")
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    # A stream reads folders. A table stored as a single file is picked from its folder by name.
    single = all(name.endswith("/late_files.parquet") for name in table.inputFiles())
    return reader.option("pathGlobFilter", "late_files.parquet").parquet(tables_dir) if single else reader.parquet(path)


def stream_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate CSV trade files as they arrive, each as a batch of its own.

    Every record comes back as it was written, with all columns of its file and the
    reasons for which it was rejected, once all files have been taken.
    """
    root = new_work_dir(spark, "csv-stream")
    stream = LandingStream(spark, delivered_texts(spark, tables_dir), f"{root}/landing", f"{root}/out", f"{root}/checkpoint",
                           ledger=RunLedger(spark, f"{root}/ledger"))
    stream.run_available()
    return stream.records()
