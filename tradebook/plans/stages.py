"""The batch run in stages that store each layer.

``bronze`` -> ``silver`` -> ``gold``, each written under one run folder and
read back by the next stage, so every output of a run sees the same rows and
each stage can be rerun on its own. Layout under the run folder::

    bronze/source_file=<file>/...            raw text rows
    column_report/...                        columns each file lacks or adds, when asked for
    silver/_flagged/source_file=<file>/...   rows with their tags (staging)
    silver/valid_trades/...                  typed valid trades
    silver/rejected_trades/...               raw rejected rows + reason text
    silver/warnings/...                      raw warned valid rows
    gold/<dataset>/...                       P&L and position tables
    gold/daily_summary/report_date=<d>/dataset=<name>/...
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tradebook.columns import FILE_COLUMN, GOLD_DATASETS
from tradebook.operators.audit import rejection_summary_lines
from tradebook.operators.clean import clean_trades, money_as_double
from tradebook.operators.validate import is_rejected, is_warned, valid_rows
from tradebook.plans.batch import TradeBatch, gold_tables, rejected_table, requested_datasets, warnings_table
from tradebook.sinks.database import write_table
from tradebook.sinks.files import read_by_file, write_by_file, write_parquet
from tradebook.session import new_work_dir, utc_today
from tradebook.sources.bronze import conform_bronze

GOLD_FORMATS = ("parquet", "database")

# Columns of the daily summary bundle, in order.
DAILY_SUMMARY_COLUMNS = (
    ("report_date", "date"), ("dataset", "string"), ("symbol", "string"), ("asset_class", "string"),
    ("currency", "string"), ("trader", "string"), ("buy_notional", "double"), ("sell_notional", "double"),
    ("total_notional", "double"), ("net_pnl", "double"), ("trade_count", "bigint"), ("buy_qty", "bigint"),
    ("sell_qty", "bigint"), ("net_position", "bigint"), ("as_of_date", "date"),
)


class RejectionGateError(RuntimeError):
    """Raised before any silver or gold write when the gate is on and rows were rejected."""

    def __init__(self, rejected_count: int, summary: list[str]) -> None:
        self.rejected_count = rejected_count
        self.summary = summary
        lines = "\n".join(f"  {s}" for s in summary)
        super().__init__(f"{rejected_count} row(s) failed validation; run stopped before writing.\n{lines}")


@dataclass(frozen=True)
class RunLayout:
    """Where one run's tables live."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def column_report(self) -> str:
        return f"{self.root}/column_report"

    @property
    def flagged(self) -> str:
        return f"{self.root}/silver/_flagged"

    @property
    def valid_trades(self) -> str:
        return f"{self.root}/silver/valid_trades"

    @property
    def rejected_trades(self) -> str:
        return f"{self.root}/silver/rejected_trades"

    @property
    def warnings(self) -> str:
        return f"{self.root}/silver/warnings"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def daily_summary(self) -> str:
        return f"{self.root}/gold/daily_summary"


@dataclass
class SilverOutputs:
    """The stored silver tables. Those that may not be wanted are opened on first use, as that lists a folder for each file."""

    flagged: DataFrame
    layout: RunLayout
    read: Callable[[str], DataFrame]
    counts: dict[str, int] = field(default_factory=dict)

    @cached_property
    def valid_trades(self) -> DataFrame:
        return self.read(self.layout.valid_trades)

    @cached_property
    def rejected_trades(self) -> DataFrame:
        return self.read(self.layout.rejected_trades)

    @cached_property
    def warnings(self) -> DataFrame:
        return self.read(self.layout.warnings)


def store_bronze(spark: SparkSession, bronze: DataFrame, layout: RunLayout,
                 files: Iterable[str] | None = None) -> DataFrame:
    """Write the bronze rows by source file and read them back."""
    write_by_file(conform_bronze(bronze), layout.bronze, files)
    return conform_bronze(read_by_file(spark, layout.bronze))


def silver_stage(
    spark: SparkSession,
    bronze: DataFrame,
    layout: RunLayout,
    *,
    fail_on_validation_error: bool = True,
    per_file: bool = False,
    ingested_at: dt.datetime | None = None,
    files: Iterable[str] | None = None,
) -> SilverOutputs:
    """Validate, apply the gate, clean, and write the three silver tables.

    The flagged rows are stored once and counted on the way. With the gate on they
    are staged in the session's work folder instead of the run's, and the stage raises
    :class:`RejectionGateError` (carrying the rejection summary) if any was
    rejected, before a table of the run is written. The three tables are written even when empty.
    """
    batch = TradeBatch(bronze, per_file=per_file, ingested_at=ingested_at)
    files = list(files) if files is not None else None
    staged = new_work_dir(spark, "flagged") if fail_on_validation_error else layout.flagged
    counts = write_by_file(batch.flagged, staged, files, metrics={
        "bronze": F.count(F.lit(1)), "valid": F.count_if(~is_rejected()), "rejected": F.count_if(is_rejected()),
        "warnings": F.count_if(is_warned())})

    def read(path: str) -> DataFrame:
        df = read_by_file(spark, path)
        return df if files is None else df.where(F.col(FILE_COLUMN).isin(*files))

    flagged = read(staged)
    if fail_on_validation_error and counts["rejected"]:
        raise RejectionGateError(counts["rejected"], rejection_summary_lines(flagged))
    # The flagged rows are read back by file, so the three tables need no second rebalance.
    write_by_file(clean_trades(valid_rows(flagged), batch.ingested_at), layout.valid_trades, files, rebalance=False)
    write_by_file(rejected_table(flagged), layout.rejected_trades, files, rebalance=False)
    write_by_file(warnings_table(flagged), layout.warnings, files, rebalance=False)
    return SilverOutputs(flagged=flagged, layout=layout, read=read, counts=counts)


def daily_summary_frame(tables: Mapping[str, DataFrame], report_date: dt.date) -> DataFrame:
    """All gold tables in one frame, by column name, with ``dataset`` and ``report_date``."""
    parts = []
    for name, df in tables.items():
        cols = []
        for col, typ in DAILY_SUMMARY_COLUMNS:
            if col == "report_date":
                cols.append(F.lit(report_date).cast(DateType()).alias(col))
            elif col == "dataset":
                cols.append(F.lit(name).alias(col))
            elif col in df.columns:
                cols.append(F.col(col).cast(typ).alias(col))
            else:
                cols.append(F.lit(None).cast(typ).alias(col))
        parts.append(df.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def write_daily_summary(bundle: DataFrame, path: str, report_date: dt.date) -> str:
    """Store the bundle of one report date by dataset, replacing all that the date had."""
    (bundle.drop("report_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("dataset")
        .parquet(f"{path}/report_date={report_date}"))
    return path


def read_daily_summary(spark: SparkSession, path: str, report_date: dt.date) -> DataFrame:
    """The stored bundle of one report date; no rows if the date had no valid trade."""
    schema = ", ".join(f"{name} {kind}" for name, kind in DAILY_SUMMARY_COLUMNS)
    stored = spark.read.schema(schema).parquet(path).where(F.col("report_date") == F.lit(report_date))
    return stored.select(*[name for name, _ in DAILY_SUMMARY_COLUMNS])


def gold_stage(
    spark: SparkSession,
    silver: DataFrame,
    layout: RunLayout,
    *,
    outputs: Iterable[str] | None = None,
    fmt: str = "parquet",
    database_url: str | None = None,
    database_schema: str | None = None,
    database_properties: Mapping[str, str] | None = None,
    report_date: dt.date | None = None,
    as_of_date: dt.date | None = None,
) -> dict[str, int]:
    """Compute the requested gold groups from stored silver, write them and the daily bundle.

    Returns the row count of each written dataset. An unknown ``fmt``, or
    ``fmt='database'`` without ``database_url``, is a ``ValueError`` raised
    before any work.
    """
    if fmt not in GOLD_FORMATS:
        raise ValueError(f"unknown gold output format {fmt!r}; expected one of {GOLD_FORMATS}")
    if fmt == "database" and not database_url:
        raise ValueError("gold output to a database needs a connection URL")
    datasets = requested_datasets(outputs)
    tables = {name: money_as_double(df) for name, df in gold_tables(silver, datasets, as_of_date).items()}
    stored: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if fmt == "parquet":
            write_parquet(df, layout.gold(name))
            stored[name] = spark.read.parquet(layout.gold(name))
        else:
            write_table(df, database_url, name, schema=database_schema, properties=database_properties)
            stored[name] = df
    counts = {name: df.count() for name, df in stored.items()}
    if stored:
        report_date = report_date or utc_today()
        bundle = daily_summary_frame({n: stored[n] for n in GOLD_DATASETS if n in stored}, report_date)
        write_daily_summary(bundle, layout.daily_summary, report_date)
    return counts


@dataclass
class RunResult:
    """Counts and locations of one batch run."""

    layout: RunLayout
    counts: dict[str, int]
    gold_counts: dict[str, int]
    silver: SilverOutputs | None = None

    def summary_row(self) -> dict:
        return {
            "bronze_count": self.counts.get("bronze", 0),
            "valid_count": self.counts.get("valid", 0),
            "rejected_count": self.counts.get("rejected", 0),
            "warning_count": self.counts.get("warnings", 0),
            **{f"{name}_rows": self.gold_counts.get(name, 0) for name in GOLD_DATASETS},
        }


SUMMARY_SCHEMA = ", ".join(
    [f"{c} bigint" for c in ("bronze_count", "valid_count", "rejected_count", "warning_count")]
    + [f"{n}_rows bigint" for n in GOLD_DATASETS]
)


def run_batch(
    spark: SparkSession,
    bronze: DataFrame,
    root: str,
    *,
    fail_on_validation_error: bool = False,
    outputs: Iterable[str] | None = None,
    report_date: dt.date | None = None,
    as_of_date: dt.date | None = None,
    ingested_at: dt.datetime | None = None,
    per_file: bool = False,
) -> RunResult:
    """Bronze, silver and gold for one batch under ``root``."""
    layout = RunLayout(root)
    stored = store_bronze(spark, bronze, layout)
    silver = silver_stage(spark, stored, layout, fail_on_validation_error=fail_on_validation_error,
                          per_file=per_file, ingested_at=ingested_at)
    gold_counts = gold_stage(spark, silver.valid_trades, layout, outputs=outputs, report_date=report_date,
                             as_of_date=as_of_date)
    return RunResult(layout=layout, counts=silver.counts, gold_counts=gold_counts, silver=silver)


def summary_frame(spark: SparkSession, result: RunResult) -> DataFrame:
    """The run summary as a one-row DataFrame."""
    return spark.createDataFrame([result.summary_row()], SUMMARY_SCHEMA)


def operator_summary(spark: SparkSession, result: RunResult, source: str) -> DataFrame:
    """One row for the operators of a run: its source, row counts per layer, gold table sizes and validation errors."""
    counts = result.counts
    sizes = ",".join(f"{name}={result.gold_counts[name]}" for name in GOLD_DATASETS if name in result.gold_counts)
    errors = "\n".join(sorted(f"REJECT:{line}" for line in rejection_summary_lines(result.silver.flagged)))
    return spark.createDataFrame(
        [(source, counts["bronze"], counts["valid"], counts["rejected"], counts["warnings"], sizes, errors)],
        "source string, bronze_row_count bigint, silver_valid_count bigint, silver_rejected_count bigint, "
        "silver_warning_count bigint, gold_datasets string, validation_errors string")
