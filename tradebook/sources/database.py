"""Trade rows from a database table, read through Spark's JDBC source and rendered as text.

A database row is typed; the bronze layer is text. :func:`render_as_text`
writes every value the way a text export would: integers in plain digits,
dates ``yyyy-MM-dd``, instants ``yyyy-MM-dd HH:mm:ss`` (UTC) with
``.ffffff`` only when there are microseconds, doubles as their shortest
round-trip text without an exponent, strings unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType


def double_text(c: Column) -> Column:
    """Shortest text that reads back to the same double, never in exponent form.

    Spark already writes values between 1e-3 and 1e7 that way ('213.45',
    '310.0'); others come out as e.g. '1.0E-4', whose decimal point is moved.
    """
    text = c.cast("string")
    power = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(sign, F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~text.contains("E"), text).when(power < 0, small).otherwise(large)


def instant_text(c: Column, ntz: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC, whatever the session time zone."""
    wall = c if ntz else F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    micros = F.pmod(F.unix_micros(c.cast("timestamp")), F.lit(1_000_000))
    base = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def render_as_text(df: DataFrame) -> DataFrame:
    """Every column of a typed table as text; nulls stay null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            out = c
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out = double_text(c.cast("double"))
        elif isinstance(f.dataType, DateType):
            out = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, TimestampType):
            out = instant_text(c)
        elif isinstance(f.dataType, TimestampNTZType):
            out = instant_text(c, ntz=True)
        else:
            out = c.cast("string")
        cols.append(out.alias(f.name))
    return df.select(*cols)


def read_query(spark: SparkSession, url: str, query: str, *, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Rows of a caller's SELECT, read in parallel ranges of ``partition_column`` when given.

    With a partition column the query is wrapped as a derived table and
    Spark issues one range query per partition, so executors read in
    parallel instead of one connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) trades_query")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def column_bounds(spark: SparkSession, url: str, query: str, column: str,
                  properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column`` in a query's rows (one small query)."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) bounds_query",
                     properties=properties).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_query_in_ranges(spark: SparkSession, url: str, query: str, column: str, num_partitions: int,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """A query's rows read in ``num_partitions`` parallel ranges of an integer ``column``.

    The bounds are looked up first, so every row falls in some range; an
    empty result is read with a single query.
    """
    lo, hi = column_bounds(spark, url, query, column, properties)
    if lo is None:
        return read_query(spark, url, query, properties=properties)
    return read_query(spark, url, query, properties=properties, partition_column=column, lower_bound=int(lo),
                      upper_bound=int(hi) + 1, num_partitions=num_partitions)


def read_trades_as_text(spark: SparkSession, url: str, query: str, *, order_column: str | None = None,
                        num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database SELECT as text rows, ready for validation.

    With ``order_column`` (an integer insert sequence) and ``num_partitions``
    the rows are read in parallel ranges of that column.
    """
    if order_column and num_partitions:
        rows = read_query_in_ranges(spark, url, query, order_column, num_partitions, properties)
    else:
        rows = read_query(spark, url, query, properties=properties)
    return render_as_text(rows)
