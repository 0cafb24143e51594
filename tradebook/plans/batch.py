"""One batch of trades through the layers, as lazy DataFrames.

A :class:`TradeBatch` wraps a bronze DataFrame and exposes the flagged rows,
the three silver views and the gold tables. Nothing runs until an action; the
stage functions in :mod:`tradebook.plans.stages` store each layer and read it
back, so that every output of a run sees the same flagged rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.columns import (
    BRONZE_KEY,
    GOLD_DATASETS,
    GOLD_GROUPS,
    ISSUES_COLUMN,
    REJECT_TAGS,
    ROW_COLUMN,
    WARNING_TAGS,
)
from tradebook.functions.formatting import reject_text, warning_text
from tradebook.operators.clean import clean_trades, run_instant
from tradebook.operators.trading_book import gold_from_book, trading_book
from tradebook.operators.validate import PARSED_COLUMNS, flag_trades, rejected_rows, valid_rows, warned_rows
from tradebook.session import checkpoint_root


def requested_datasets(outputs: Iterable[str] | None) -> list[str]:
    """Gold datasets for a list of group names ('pnl', 'positions'); unknown names are ignored."""
    groups = ["pnl", "positions"] if outputs is None else list(outputs)
    names: list[str] = []
    for g in groups:
        for d in GOLD_GROUPS.get(g, ()):
            if d not in names:
                names.append(d)
    return names


def gold_tables(silver: DataFrame, datasets: Iterable[str] = GOLD_DATASETS,
                as_of_date: dt.date | None = None, by: Iterable[str] = ()) -> dict[str, DataFrame]:
    """The requested gold tables (exact decimals kept), from one pass over the silver trades.

    The trades are summed up to their trading book, which is checkpointed; every table is built from it.
    """
    checkpoint_root(silver.sparkSession)
    tables = gold_from_book(trading_book(silver, by).checkpoint(eager=True), as_of_date, by)
    return {name: tables[name] for name in datasets}


class TradeBatch:
    """A bronze batch with its validation, silver and gold views.

    ``per_file`` makes each source file an independent batch: duplicates and
    absent columns are judged within the file. ``order_cols`` give row
    identity and feed order.
    """

    def __init__(
        self,
        bronze: DataFrame,
        *,
        per_file: bool = False,
        ingested_at: dt.datetime | None = None,
        order_cols: Iterable[str] = BRONZE_KEY,
        exact_exclude: Iterable[str] = (ROW_COLUMN,),
        presence: Mapping[str, bool] | None = None,
    ) -> None:
        self.bronze = bronze
        self.per_file = per_file
        self.ingested_at = run_instant(ingested_at)
        self.order_cols = list(order_cols)
        self.exact_exclude = tuple(exact_exclude)
        self.presence = presence

    @cached_property
    def flagged(self) -> DataFrame:
        return flag_trades(
            self.bronze,
            order_cols=self.order_cols,
            batch_cols=["source_file"] if self.per_file else [],
            exact_exclude=self.exact_exclude,
            presence=self.presence,
        )

    @property
    def valid(self) -> DataFrame:
        return valid_rows(self.flagged)

    @property
    def rejected(self) -> DataFrame:
        return rejected_rows(self.flagged)

    @property
    def warned(self) -> DataFrame:
        return warned_rows(self.flagged)

    @cached_property
    def silver(self) -> DataFrame:
        return clean_trades(self.valid, self.ingested_at)

    def gold(self, datasets: Iterable[str] = GOLD_DATASETS, as_of_date: dt.date | None = None) -> dict[str, DataFrame]:
        return gold_tables(self.silver, datasets, as_of_date)


def raw_columns(flagged: DataFrame) -> list[str]:
    """The bronze columns of a flagged frame."""
    internal = {*PARSED_COLUMNS, REJECT_TAGS, WARNING_TAGS}
    return [c for c in flagged.columns if c not in internal]


def rejected_table(flagged: DataFrame) -> DataFrame:
    """Stored rejected rows: raw text plus the reason text."""
    return rejected_rows(flagged).select(*raw_columns(flagged), reject_text(F.col(REJECT_TAGS)).alias(ISSUES_COLUMN))


def warnings_table(flagged: DataFrame) -> DataFrame:
    """Stored warned rows: raw text plus the warning tags joined with '|'."""
    return warned_rows(flagged).select(*raw_columns(flagged), warning_text(F.col(WARNING_TAGS)).alias("_warning_reasons"))
