"""The bronze stage: pick the reader for a source and produce bronze rows.

``source_type`` is ``csv`` (default), ``excel`` or ``database``. A CSV or
workbook path may be one file or a folder; a folder may hold both kinds, and
their rows are combined by column name. Any other source type is a
``ValueError``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.sources.bronze import conform_bronze
from tradebook.sources.database import read_trades_as_text
from tradebook.sources.landing_csv import read_landing_csv
from tradebook.sources.workbooks import read_xlsx_cells, workbook_bronze

# Paths with these endings are files; any other path is a folder, dots or not.
FILE_SUFFIXES = (".csv", ".xlsx", ".xlsm")
SOURCE_TYPES = ("csv", "excel", "database")


def _split(path: str) -> tuple[str, str | None]:
    """A folder and a name pattern: a single file becomes its folder plus its own name."""
    if os.path.splitext(path)[1].lower() in FILE_SUFFIXES:
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None


def read_directory(spark: SparkSession, folder: str, csv_pattern: str = "*.csv", workbook_pattern: str = "*.xlsx",
                   sheet: str | int = 0, multi_line: bool = True) -> DataFrame:
    """CSV files and workbooks of one folder, combined by column name (missing columns null).

    Raises FileNotFoundError if the folder holds neither.
    """
    workbooks = spark.read.format("binaryFile").option("pathGlobFilter", workbook_pattern).load(folder).inputFiles()
    if not workbooks:
        return read_landing_csv(spark, folder, csv_pattern, multi_line)
    cells = read_xlsx_cells(spark, folder, workbook_pattern)
    try:
        csv_rows = read_landing_csv(spark, folder, csv_pattern, multi_line)
    except FileNotFoundError:
        return conform_bronze(workbook_bronze(cells, sheet))
    return conform_bronze(csv_rows.unionByName(conform_bronze(workbook_bronze(cells, sheet)),
                                               allowMissingColumns=True))


def load_bronze(spark: SparkSession, source_type: str = "csv", path: str | None = None, *,
                pattern: str | None = None, sheet: str | int = 0, url: str | None = None, query: str | None = None,
                order_column: str | None = None, options: Mapping[str, str] | None = None,
                source_label: str = "database", multi_line: bool = True) -> DataFrame:
    """Bronze rows from a configured source.

    A CSV folder without a ``pattern`` may hold workbooks too. Quoted cells may
    hold line breaks unless ``multi_line`` is off, which saves following the quotes.

    Database rows have no file: ``source_file`` is ``source_label`` and
    ``row_no`` the ``order_column`` (an insert sequence); without one, rows
    are numbered in read order, which the stored bronze table then fixes.
    """
    if source_type not in SOURCE_TYPES:
        raise ValueError(f"unknown source type {source_type!r}; expected one of {SOURCE_TYPES}")
    if source_type == "database":
        if not url or not query:
            raise ValueError("a database source needs a connection URL and a query")
        rows = read_trades_as_text(spark, url, query, order_column=order_column,
                                   num_partitions=spark.sparkContext.defaultParallelism if order_column else None,
                                   properties=options)
        number = F.col(order_column).cast("bigint") if order_column else F.monotonically_increasing_id() + 1
        return conform_bronze(rows.withColumns({"row_no": number, "source_file": F.lit(source_label)}))
    if not path:
        raise ValueError(f"a {source_type} source needs a path")
    folder, name = _split(path)
    if source_type == "csv":
        if not (pattern or name):
            return read_directory(spark, folder, sheet=sheet, multi_line=multi_line)
        return read_landing_csv(spark, folder, pattern or name, multi_line)
    return conform_bronze(workbook_bronze(read_xlsx_cells(spark, folder, pattern or name or "*.xlsx"), sheet))
