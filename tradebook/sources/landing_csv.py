"""Landing CSV files read as text, matching columns by header name.

Spark's CSV reader applies one schema to every file of a scan and matches it
by position, so files with reordered or missing header columns would swap
values silently. Here every line is read positionally as text
(``_c0 .. _c<width-1>``), each file's first line gives that file's names, and
every value is placed by name. The same function turns a batch scan or a
streaming micro-batch into bronze rows.

Feed order needs a line number. A file may be split over several tasks, so
each split's lines are counted (one small row per split), the splits of a
file are given running offsets, and each line's number is its split's offset
plus its place within the split. The split table is joined back with a size
check, so nothing about a file passes through one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradebook.columns import FILE_COLUMN, NOTES_COLUMN, ROW_COLUMN, TRADE_COLUMNS, TRADE_FILE_GLOB
from tradebook.functions.text import strip
from tradebook.operators.joins import lookup_join
from tradebook.sources.bronze import conform_bronze
from tradebook.sources.quoted_csv import read_records

# Positional columns read per line of a stream, whose files are not known beforehand.
DEFAULT_WIDTH = 256

# Options that keep CSV text exactly as written: doubled quotes inside quoted
# values, no trimming, and an empty field kept apart from a missing one.
CSV_TEXT_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def positional_schema(width: int = DEFAULT_WIDTH) -> StructType:
    return StructType([StructField(f"_c{i}", StringType()) for i in range(width)])


def with_file_fields(lines: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Add the physical file path, split start and logical file name of each line."""
    name = file_name if file_name is not None else F.col("_metadata.file_name")
    return lines.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        name.alias("_file"),
    )


def widest_header(spark: SparkSession, folder: str, pattern: str = TRADE_FILE_GLOB) -> int:
    """Number of columns of the file with the most. Raises FileNotFoundError if no file matches."""
    headers = landing_headers(spark, folder, pattern)
    if not headers.inputFiles():
        raise FileNotFoundError(f"no file matches {pattern} in {folder}")
    return headers.agg(F.max(F.size(F.split("header_line", ",")))).first()[0] or 1


def read_lines(spark: SparkSession, folder: str, pattern: str, width: int) -> DataFrame:
    """Every line of the matching files, positionally, with file fields (batch)."""
    reader = spark.read.schema(positional_schema(width)).options(**CSV_TEXT_OPTIONS)
    return with_file_fields(reader.option("pathGlobFilter", pattern).csv(folder))


def read_multi_line(spark: SparkSession, folder: str, pattern: str, width: int) -> DataFrame:
    """Every record of the matching files, positionally and numbered; quoted cells may hold line breaks."""
    cells = F.from_csv("record", ", ".join(f"_c{i} string" for i in range(width)), CSV_TEXT_OPTIONS)
    return read_records(spark, folder, pattern).select("_path", "_file", "_line", cells.alias("_cells")) \
        .select("_path", "_file", "_line", "_cells.*")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``_line``: the 1-based line number within its physical file.

    ``lines`` must come straight from a file scan (a batch read or a
    streaming micro-batch), so that rows of a split are in file order.
    """
    ids = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = ids.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first_id",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = lookup_join(ids, offsets, ["_path", "_block"])
    return numbered.withColumn("_line", F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1) \
        .drop("_id", "_first_id", "_before")


def file_headers(numbered: DataFrame, width: int) -> DataFrame:
    """One row per file: ``_names``, its header names by position, trimmed."""
    return numbered.where(F.col("_line") == 1).select(
        "_path", "_file", F.array(*[strip(F.col(f"_c{i}")) for i in range(width)]).alias("_names"))


def header_names(headers: DataFrame) -> list[str]:
    """Distinct column names across the headers (a short list: one entry per name)."""
    names = headers.select(F.explode("_names").alias("n")).where(F.col("n").isNotNull() & (F.col("n") != "")).distinct()
    return sorted(r["n"] for r in names.collect())


def lines_to_bronze(lines: DataFrame, width: int = DEFAULT_WIDTH, extra_names: Iterable[str] | None = None) -> DataFrame:
    """Bronze rows from positional lines: values placed by header name.

    A column absent from a file's header is null on its rows; an empty cell
    of a present column is ''. Standard columns come first, then ``notes``,
    then any other header names (collected from the headers unless
    ``extra_names`` is given). A record whose cells are all empty is a row;
    a line without any character is not read.
    """
    return numbered_to_bronze(number_lines(lines), width, extra_names)


def numbered_to_bronze(numbered: DataFrame, width: int, extra_names: Iterable[str] | None = None) -> DataFrame:
    """Bronze rows from positional lines that have their number in ``_line``; see :func:`lines_to_bronze`."""
    headers = file_headers(numbered, width)
    positions = [F.col(f"_c{i}") for i in range(width)]
    body = numbered.where(F.col("_line") > 1).select("_path", "_file", "_line", F.array(*positions).alias("_values"))
    joined = lookup_join(body, headers.drop("_file"), ["_path"])
    standard = [*TRADE_COLUMNS, NOTES_COLUMN]
    if extra_names is None:
        extra_names = [n for n in header_names(headers) if n not in standard]
    cols = [F.col("_file").alias(FILE_COLUMN), (F.col("_line") - 1).cast("bigint").alias(ROW_COLUMN)]
    for name in [*standard, *extra_names]:
        position = F.array_position("_names", F.lit(name))
        value = F.when(position > 0, F.coalesce(F.try_element_at("_values", position.cast("int")), F.lit("")))
        cols.append(value.alias(name))
    return conform_bronze(joined.select(*cols))


def read_landing_csv(spark: SparkSession, folder: str, pattern: str = TRADE_FILE_GLOB,
                     multi_line: bool = False) -> DataFrame:
    """Bronze rows of every landing CSV file in ``folder`` matching ``pattern``, with all columns of all headers.

    ``multi_line`` allows line breaks in quoted cells. Large files are split over
    tasks either way. Raises FileNotFoundError if no file matches.
    """
    width = widest_header(spark, folder, pattern)
    if multi_line:
        return numbered_to_bronze(read_multi_line(spark, folder, pattern, width), width)
    return lines_to_bronze(read_lines(spark, folder, pattern, width), width)


def landing_headers(spark: SparkSession, folder: str, pattern: str = TRADE_FILE_GLOB) -> DataFrame:
    """Per landing file: ``file_name`` and its first line (the header as written), for drift reports."""
    lines = spark.read.option("pathGlobFilter", pattern).text(folder).select(
        "value", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))
    return lines.where(F.col("_block") == 0).groupBy("file_name").agg(
        F.min_by("value", "_id").alias("header_line"))
