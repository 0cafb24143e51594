"""Reports over the run ledger: one record per attempt to process a landing file.

Ledger records name a file by path, sometimes written as a ``file:`` URI of
the same path; the prefix is removed before comparing with the landing
listing. Records stored twice count once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.columns import TRADE_FILE_GLOB
from tradebook.functions.dates import utc_date

# Columns of a ledger record, in stored order.
LEDGER_SCHEMA = (
    "source_file string, triggered_at timestamp, dry_run boolean, run_id bigint, status string, "
    "quality_report struct<table_counts: array<struct<table_name: string, row_count: bigint>>, "
    "empty_tables: array<string>, passed: boolean>, "
    "reconciliation struct<bronze_count: bigint, silver_valid_count: bigint, silver_rejected_count: bigint, "
    "unaccounted: bigint, passed: boolean, message: string>, "
    "error string, completed_at timestamp"
)
LEDGER_COLUMNS = ("source_file", "triggered_at", "dry_run", "run_id", "status", "quality_report",
                  "reconciliation", "error", "completed_at")

FAILED_STATUSES = ("failed", "error")


def glob_regex(pattern: str) -> str:
    """A shell file-name pattern (``*`` and ``?``) as an anchored regular expression."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def ledger_path(c: str | Column = "source_file") -> Column:
    """The landing path a ledger record names: a leading ``file:`` removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "^file:", "")


def distinct_records(ledger: DataFrame) -> DataFrame:
    """Ledger records with exact copies collapsed, plus their ``path``."""
    return ledger.select(*LEDGER_COLUMNS).dropDuplicates().withColumn("path", ledger_path())


def trade_files(listing: DataFrame, pattern: str = TRADE_FILE_GLOB) -> DataFrame:
    """Landing files whose name matches ``pattern`` (``*.csv.tmp``, workbooks and others do not)."""
    return listing.where(F.col("file_name").rlike(glob_regex(pattern))).select("path", "file_name")


def processed_paths(ledger: DataFrame) -> DataFrame:
    """Paths with at least one ``success`` record; other statuses never mark a file processed."""
    return (ledger.where(F.col("status") == "success").select(ledger_path().alias("path")).distinct()
            .withColumn("processed", F.lit(True)))


def new_files(listing: DataFrame, ledger: DataFrame, pattern: str = TRADE_FILE_GLOB) -> DataFrame:
    """Every trade file with ``processed``: whether a success record exists for its path."""
    files = trade_files(listing, pattern)
    return (files.join(processed_paths(ledger), "path", "left")
            .select("path", "file_name", F.coalesce("processed", F.lit(False)).alias("processed")))


def file_status_board(listing: DataFrame, ledger: DataFrame, pattern: str = TRADE_FILE_GLOB) -> DataFrame:
    """Per trade file: attempts, latest status, last success and whether it is processed."""
    records = distinct_records(ledger)
    per_path = records.groupBy("path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("triggered_at", "status"))["status"].alias("latest_status"),
        F.max(F.when(F.col("status") == "success", F.col("triggered_at"))).alias("last_success_at"),
    )
    return (trade_files(listing, pattern).join(per_path, "path", "left")
            .select("path", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "latest_status",
                    "last_success_at", F.col("last_success_at").isNotNull().alias("processed")))


def retry_queue(listing: DataFrame, ledger: DataFrame, pattern: str = TRADE_FILE_GLOB) -> DataFrame:
    """Trade files attempted, never succeeded: failure count and the latest error."""
    records = distinct_records(ledger)
    failed = F.col("status").isin(*FAILED_STATUSES)
    per_path = records.groupBy("path").agg(
        F.count_if(failed).alias("failures"),
        F.count_if(F.col("status") == "success").alias("_successes"),
        F.max(F.when(failed, F.struct("triggered_at", "error"))).alias("_last"),
    ).where((F.col("failures") > 0) & (F.col("_successes") == 0))
    return (trade_files(listing, pattern).join(per_path, "path")
            .select("path", "failures", F.col("_last")["error"].alias("last_error"),
                    F.col("_last")["triggered_at"].alias("last_failed_at")))


def outcomes_by_day(ledger: DataFrame) -> DataFrame:
    """Attempts and distinct files per UTC day and status."""
    records = distinct_records(ledger)
    return records.groupBy(utc_date(F.col("triggered_at")).alias("run_date"), "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("path").alias("files"))


def check_failures(ledger: DataFrame) -> DataFrame:
    """Success records whose quality check or reconciliation failed."""
    records = distinct_records(ledger)
    quality = F.col("quality_report")["passed"]
    recon = F.col("reconciliation")["passed"]
    failed = F.coalesce(~quality, F.lit(False)) | F.coalesce(~recon, F.lit(False))
    return records.where((F.col("status") == "success") & failed).select(
        "path", "triggered_at", quality.alias("quality_passed"), recon.alias("reconciliation_passed"),
        F.array_join(F.col("quality_report")["empty_tables"], ",").alias("empty_tables"),
        F.col("reconciliation")["unaccounted"].alias("unaccounted"),
    )


def flatten(ledger: DataFrame) -> DataFrame:
    """One tidy row per distinct record."""
    records = distinct_records(ledger)
    rec = F.col("reconciliation")
    quality = F.col("quality_report")
    return records.select(
        "path", "triggered_at", "completed_at", "dry_run", "run_id", "status",
        rec["bronze_count"].alias("bronze_count"),
        rec["silver_valid_count"].alias("valid_count"),
        rec["silver_rejected_count"].alias("rejected_count"),
        rec["unaccounted"].alias("unaccounted"),
        rec["passed"].alias("reconciliation_passed"),
        quality["passed"].alias("quality_passed"),
        F.array_join(quality["empty_tables"], ",").alias("empty_tables"),
        "error",
    )


def narrative(ledger: DataFrame) -> DataFrame:
    """An end-of-day sentence or two per distinct record, for operators."""
    records = flatten(ledger)
    when_text = F.date_format(F.col("triggered_at"), "yyyy-MM-dd HH:mm 'UTC'")
    file_name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    counts = F.format_string(
        "%s bronze rows: %s valid, %s rejected.",
        F.format_number(F.col("bronze_count"), 0), F.format_number(F.col("valid_count"), 0),
        F.format_number(F.col("rejected_count"), 0),
    )
    checks = F.concat(
        F.when(F.col("reconciliation_passed"), F.lit(" Reconciliation passed."))
        .otherwise(F.format_string(" Reconciliation failed with %s unaccounted rows.", F.col("unaccounted"))),
        F.when(F.col("quality_passed"), F.lit(" Every table has rows."))
        .otherwise(F.concat(F.lit(" Empty tables: "), F.coalesce(F.nullif(F.col("empty_tables"), F.lit("")),
                                                               F.lit("none listed")), F.lit("."))),
    )
    text = (
        F.when(F.col("status") == "success",
               F.concat(F.format_string("%s processed %s. ", file_name, when_text), counts, checks))
        .when(F.col("status") == "dry_run", F.format_string("%s was found new on %s (dry run, not processed).",
                                                             file_name, when_text))
        .when(F.col("status") == "pending", F.format_string("%s started %s and has not finished.", file_name,
                                                            when_text))
        .otherwise(F.format_string("%s %s on %s: %s. It will be retried next cycle.", file_name, F.col("status"),
                                   when_text, F.coalesce(F.col("error"), F.lit("no error text"))))
    )
    return records.select("path", "triggered_at", "status", text.alias("narrative"))
