"""One call for the whole end-of-day batch: source to bronze, silver and gold, with a summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from tradebook.plans.bronze_stage import load_bronze
from tradebook.plans.stages import RunResult, run_batch


def run_end_of_day(
    spark: SparkSession,
    output_root: str,
    *,
    source_type: str = "csv",
    path: str | None = None,
    pattern: str | None = None,
    sheet: str | int = 0,
    url: str | None = None,
    query: str | None = None,
    order_column: str | None = None,
    options: Mapping[str, str] | None = None,
    fail_on_validation_error: bool = True,
    outputs: Iterable[str] | None = None,
    report_date: dt.date | None = None,
    as_of_date: dt.date | None = None,
) -> RunResult:
    """Load the configured source, then run and store every layer under ``output_root``.

    With ``fail_on_validation_error`` (the default) a batch with any rejected
    row raises :class:`tradebook.plans.stages.RejectionGateError` before any
    silver or gold table is written. ``outputs`` picks gold groups
    (``pnl``, ``positions``; default both; unknown names are ignored).
    """
    bronze = load_bronze(spark, source_type, path, pattern=pattern, sheet=sheet, url=url, query=query,
                         order_column=order_column, options=options)
    return run_batch(spark, bronze, output_root, fail_on_validation_error=fail_on_validation_error,
                     outputs=outputs, report_date=report_date, as_of_date=as_of_date)
