"""Records of CSV files whose quoted cells may hold line breaks, read by many tasks.

Whether a line break ends a record depends on the quotes before it, back to the
start of the file. A task that starts in the middle of a file can't see those,
so it follows both cases: its part starts outside a quoted cell, or inside one.
Each part then comes down to one small row: where either case ends and how many
records start in it. These rows, chained in the order of a file's parts, tell
which case holds and how many records come before. Only lines of records that
span several lines are moved, to be joined again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.operators.joins import lookup_join

# A line that starts outside a quoted cell and ends inside one: whole cells, then a quote that isn't closed.
LEFT_OPEN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\Z')

# For either case of a part: does the line start in a quoted cell, does it end in one, and how many records started so far.
CASES = ("outside", "inside")
CASE_FIELDS = {"starts_quoted": "boolean", "ends_quoted": "boolean", "records": "bigint"}
LINE_SCHEMA = "_path string, _block bigint, _file string, _id bigint, value string, " + ", ".join(
    f"{case}_{field} {kind}" for case in CASES for field, kind in CASE_FIELDS.items())


def ends_quoted(line: str, starts_quoted: bool) -> bool:
    """Whether a line ends inside a quoted cell."""
    if '"' not in line:
        return starts_quoted
    return LEFT_OPEN.match('"' + line if starts_quoted else line) is not None


def _follow_quotes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part = None
    for batch in batches:
        moved_on = (batch["_path"] != batch["_path"].shift()) | (batch["_block"] != batch["_block"].shift())
        for _, lines in batch.groupby(moved_on.cumsum(), sort=False):
            if part != (lines["_path"].iat[0], lines["_block"].iat[0]):
                part = (lines["_path"].iat[0], lines["_block"].iat[0])
                quoted, records = [False, True], [0, 0]
            # Only lines with quotes can change the state; those between keep it.
            texts = lines["value"].to_numpy()
            ends = np.empty((len(CASES), len(texts)), bool)
            before, since = list(quoted), 0
            for at in np.flatnonzero(lines["value"].str.contains('"', regex=False)):
                ends[:, since:at] = np.array(quoted)[:, None]
                outside = ends_quoted(texts[at], quoted[0])
                quoted = [outside, outside if quoted[0] == quoted[1] else ends_quoted(texts[at], quoted[1])]
                since = at
            ends[:, since:] = np.array(quoted)[:, None]
            written = ~lines["value"].isin(["", "\r"]).to_numpy()
            followed = {}
            for number, case in enumerate(CASES):
                starts = np.concatenate(([before[number]], ends[number, :-1]))
                count = records[number] + np.cumsum(~starts & written)
                records[number] = int(count[-1])
                followed |= {f"{case}_starts_quoted": starts, f"{case}_ends_quoted": ends[number], f"{case}_records": count}
            yield lines.assign(**followed)


def part_starts(lines: DataFrame) -> DataFrame:
    """One row for each part of a file: does it start in a quoted cell, and how many records start before it.

    ``_unclosed`` is the number of the file's last record if a quote in it is never closed.
    """
    parts = lines.groupBy("_path", "_block").agg(
        *[F.max_by(F.col(case), F.col("_id")).alias(case) for case in CASES])
    in_order = Window.partitionBy("_path").orderBy("_block")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A part either ends the same way in both cases, which settles the state, or keeps it, or turns it over.
    settled = F.col("outside.ends_quoted") == F.col("inside.ends_quoted")
    turned = (~settled & F.col("outside.ends_quoted")).cast("int")
    parts = parts.withColumn("_turns", F.sum(turned).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.last(F.when(settled, F.struct(F.col("outside.ends_quoted").cast("int").alias("state"), "_turns")),
                  ignorenulls=True).over(before)
    parts = parts.withColumn("_last", last).withColumn("_turned", F.coalesce(F.max("_turns").over(before), F.lit(0)))
    state = F.coalesce(F.col("_last.state"), F.lit(0)) + F.col("_turned") - F.coalesce(F.col("_last._turns"), F.lit(0))
    parts = parts.withColumn("_quoted", state % 2 == 1)
    parts = parts.withColumn("_case", F.when(F.col("_quoted"), F.col("inside")).otherwise(F.col("outside")))
    started = F.col("_case.records")
    return parts.select("_path", "_block", "_quoted", F.coalesce(F.sum(started).over(before), F.lit(0)).alias("_before"),
                        F.when(F.last("_case.ends_quoted").over(whole), F.sum(started).over(whole)).alias("_unclosed"))


def read_records(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Every record of the matching files: ``_path``, ``_file``, ``_line`` (its number in the file, from 1), ``record``.

    Lines end in LF or CR LF; line breaks in quoted cells stay as written. Empty
    lines between records are left out. A quote that is never closed is no quote:
    each line from there on is a record.
    """
    text = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_id"), "value")
    cases = [F.struct(*[F.col(f"{case}_{field}").alias(field) for field in CASE_FIELDS]).alias(case) for case in CASES]
    lines = text.mapInPandas(_follow_quotes, LINE_SCHEMA).select("_path", "_block", "_file", "_id", "value", *cases)
    placed = lookup_join(lines, part_starts(lines), ["_path", "_block"])
    case = F.when(F.col("_quoted"), F.col("inside")).otherwise(F.col("outside"))
    placed = placed.withColumn("_case", case).withColumn("_line", F.col("_before") + F.col("_case.records")).select(
        "_path", "_file", "_block", "_id", "value", "_line",
        (F.col("_case.starts_quoted") | F.col("_case.ends_quoted")).alias("_spans"),
        F.coalesce(F.col("_line") == F.col("_unclosed"), F.lit(False)).alias("_alone"))
    empty = F.col("value").isin("", "\r")
    single = placed.where(~F.col("_spans") & ~empty).select("_path", "_file", "_line", "value")
    place = F.row_number().over(Window.partitionBy("_path", "_line").orderBy("_block", "_id")) - 1
    spanning = placed.where(F.col("_spans") & ~(F.col("_alone") & empty)).withColumn(
        "_further", F.when(F.col("_alone"), place).otherwise(0))
    ordered = F.array_sort(F.collect_list(F.struct("_block", "_id", "value")))
    joined = spanning.groupBy("_path", "_file", "_line", "_further").agg(
        F.array_join(F.transform(ordered, lambda line: line["value"]), "\n").alias("value"))
    return single.unionByName(joined.withColumn("_line", F.col("_line") + F.col("_further")).drop("_further")).select(
        "_path", "_file", "_line", F.regexp_replace("value", r"\r\z", "").alias("record"))
