"""The versions of amended trades, in the order in which they were sent.

A row starts a new version if it differs from the row of the same trade id just
before it. Rows are compared within each file first, and then from file to file
by one summary row per id and file, so that an id with very many rows is never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.columns import FILE_COLUMN, ROW_COLUMN, TRADE_COLUMNS
from tradebook.functions.text import blank, null_as_empty, strip, text_digest
from tradebook.operators.joins import lookup_join

ID_AND_FILE = ["trade_id", FILE_COLUMN]
COMPARED = [c for c in TRADE_COLUMNS if c != "trade_id"]


def _rows_of_amended_ids(bronze: DataFrame) -> DataFrame:
    """The trimmed rows of every trade id whose rows are not all equal."""
    rows = bronze.where(~blank("trade_id")).select(
        FILE_COLUMN, ROW_COLUMN, *[null_as_empty(strip(c)).alias(c) for c in TRADE_COLUMNS])
    digests = rows.select("trade_id", text_digest(COMPARED).alias("_digest"))
    amended = digests.groupBy("trade_id").agg(F.min("_digest").alias("_low"), F.max("_digest").alias("_high"))
    return lookup_join(rows, amended.where("_low < _high").select("trade_id"), ["trade_id"], "left_semi")


def amendment_chain(bronze: DataFrame) -> DataFrame:
    """One row per version of each amended trade id.

    A version is a run of equal rows in feed order, so a return to earlier
    values is a new one. Gives its first row, its number of rows, price and
    status, and the columns that differ from the version before.
    """
    in_file = Window.partitionBy(*ID_AND_FILE).orderBy(ROW_COLUMN)
    rows = _rows_of_amended_ids(bronze).select(
        *ID_AND_FILE, ROW_COLUMN, F.struct(*COMPARED).alias("now"))
    rows = rows.withColumns({"before": F.lag("now").over(in_file), "place": F.row_number().over(in_file)})

    files = rows.groupBy(*ID_AND_FILE).agg(F.max_by("now", "place").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    by_file = Window.partitionBy("trade_id").orderBy(FILE_COLUMN)
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    later = by_file.rowsBetween(1, Window.unboundedFollowing)
    files = files.select(*ID_AND_FILE, F.lag("_last").over(by_file).alias("_carried"),
                         F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
                         F.sum("_rows").over(Window.partitionBy("trade_id")).alias("_total"))
    rows = lookup_join(rows, files, ID_AND_FILE).withColumns({
        "before": F.coalesce("before", "_carried"), "place": F.col("place") + F.col("_offset")})
    starts = rows.where(F.col("before").isNull() | (F.col("before") != F.col("now"))).withColumns({
        "_number": F.row_number().over(in_file), "_next": F.lead("place").over(in_file)})

    files = starts.groupBy(*ID_AND_FILE).agg(F.count(F.lit(1)).alias("_starts"), F.min("place").alias("_first"))
    files = files.select(*ID_AND_FILE, F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_versions"),
                         F.min("_first").over(later).alias("_next_file"))
    end = F.coalesce("_next", "_next_file", F.col("_total") + 1)
    changed = [F.when(F.col("before")[c] != F.col("now")[c], F.lit(c)) for c in COMPARED]
    return lookup_join(starts, files, ID_AND_FILE).select(
        "trade_id", (F.col("_versions") + F.col("_number")).alias("version_no"), FILE_COLUMN, ROW_COLUMN,
        (end - F.col("place")).alias("row_count"), F.col("now")["price"].alias("price"),
        F.col("now")["status"].alias("status"), F.concat_ws(",", *changed).alias("changed_columns"))
