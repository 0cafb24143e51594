"""Counts, summaries and reconciliation over validated batches and stored layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.columns import FILE_COLUMN, REJECT_TAGS, WARNING_TAGS
from tradebook.functions.formatting import reconcile_message, summary_line, valid_rate
from tradebook.operators.validate import is_rejected, is_warned, tag_rows


def outcome_counts(flagged: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """bronze, valid, rejected and warning counts, overall or per ``by`` group, in one aggregation."""
    rejected = is_rejected()
    warned = is_warned()
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("bronze_count"),
        F.count_if(~rejected).alias("valid_count"),
        F.count_if(rejected).alias("rejected_count"),
        F.count_if(warned).alias("warning_count"),
    )


def validation_by_file(flagged: DataFrame) -> DataFrame:
    """Per source file: row, valid, rejected and warned counts, and the valid rate in percent."""
    counts = outcome_counts(flagged, by=[FILE_COLUMN])
    return counts.withColumn("valid_rate", valid_rate(F.col("bronze_count"), F.col("valid_count")))


def tag_counts(flagged: DataFrame, tags_col: str = REJECT_TAGS, by: Iterable[str] = ()) -> DataFrame:
    """Rows per tag; a row counts once for each of its tags."""
    return tag_rows(flagged, tags_col, keep=by).groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("row_count"))


def rejection_summary(flagged: DataFrame) -> DataFrame:
    """Rejected rows per tag, with the ``<tag>: <n> row(s)`` summary line."""
    counts = tag_counts(flagged)
    return counts.select("tag", "row_count", summary_line(F.col("tag"), F.col("row_count")).alias("line"))


def rejection_summary_lines(flagged: DataFrame) -> list[str]:
    """The sorted summary lines; one short line per distinct tag, so small enough to bring back."""
    return [r["line"] for r in rejection_summary(flagged).orderBy("tag").collect()]


def warning_summary(flagged: DataFrame) -> DataFrame:
    """Warned valid rows per warning tag."""
    return tag_counts(flagged, WARNING_TAGS)


def reconcile_counts(bronze: Column, valid: Column, rejected: Column) -> list[Column]:
    unaccounted = bronze - (valid + rejected)
    return [
        bronze.alias("bronze_count"),
        valid.alias("valid_count"),
        rejected.alias("rejected_count"),
        unaccounted.alias("unaccounted"),
        (unaccounted == 0).alias("passed"),
        reconcile_message(bronze, valid, rejected).alias("message"),
    ]


def reconcile_layers(bronze: DataFrame, valid: DataFrame, rejected: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Check that every bronze row is accounted for as valid or rejected.

    The three stored tables are tagged with their layer and unioned, so one
    aggregation counts all three (per ``by`` group when given).
    """
    by = list(by)
    layers = (
        bronze.select(*by, F.lit("bronze").alias("_layer"))
        .unionByName(valid.select(*by, F.lit("valid").alias("_layer")))
        .unionByName(rejected.select(*by, F.lit("rejected").alias("_layer")))
    )
    counts = layers.groupBy(*by).agg(
        F.count_if(F.col("_layer") == "bronze").alias("_b"),
        F.count_if(F.col("_layer") == "valid").alias("_v"),
        F.count_if(F.col("_layer") == "rejected").alias("_r"),
    )
    return counts.select(*by, *reconcile_counts(F.col("_b"), F.col("_v"), F.col("_r")))


def table_counts(tables: Mapping[str, DataFrame], allow_empty: Iterable[str] = ()) -> DataFrame:
    """``table_name, row_count, is_empty, passed`` of each named table.

    ``passed`` is the verdict on all of them: true if no table outside
    ``allow_empty`` is empty.
    """
    allow = list(allow_empty)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    union = reduce(DataFrame.unionByName, counts).withColumn("is_empty", F.col("row_count") == 0)
    allowed = F.col("table_name").isin(*allow) if allow else F.lit(False)
    # One row per table, so the window over all of them is small.
    return union.withColumn("passed", F.every(~F.col("is_empty") | allowed).over(Window.partitionBy(F.lit(0))))
