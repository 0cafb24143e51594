"""Validation of bronze trade rows.

Every rule runs on every row and tags accumulate, in this order:

``exact_duplicate``, ``duplicate_trade_id``, ``missing_<field>`` (or
``missing_column_<field>`` when the field's column is absent from the batch)
for each required field, ``invalid_side``, ``non_numeric_quantity``,
``non_numeric_price``, ``non_positive_quantity``,
``settlement_before_trade_date``, ``non_integer_quantity``.

A row with any tag is rejected. A valid row may carry warnings:
``missing_broker``, ``missing_settlement_date`` (each skipped when the column
is absent from the batch) and ``unknown_asset_class``. Both tag lists are
kept as comma-joined strings in ``_reject_tags`` and ``_warning_tags``.

Keep-first checks (the two duplicate rules) are written as aggregations and
joins rather than a window (see :func:`repeat_marks`): a key that holds a large
share of the rows (blank ids, a flood of re-sent copies) never lands in one
task, and the rows found to repeat an earlier one are joined back on the
unique row key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.columns import (
    BRONZE_KEY,
    KNOWN_ASSET_CLASSES,
    REJECT_TAGS,
    REQUIRED_COLUMNS,
    ROW_COLUMN,
    VALID_SIDES,
    WARNING_TAGS,
)
from tradebook.functions.dates import parse_datetime, with_parsed_dates
from tradebook.functions.numbers import PRICE_TYPE, number_from_text, parse_price, parse_quantity, quantity_from_text
from tradebook.functions.text import blank, filled, null_as_empty, strip, strips_to, text_digest
from tradebook.operators.joins import lookup_join

TAG_SEPARATOR = ","

# Columns whose absence from a batch changes the rules.
PRESENCE_COLUMNS = (*REQUIRED_COLUMNS, "broker", "settlement_date")

# Parsed values added by validation and reused by cleaning.
PARSED_COLUMNS = {
    "_qty": lambda: parse_quantity("quantity"),
    "_px": lambda: parse_price("price"),
    "_trade_ts": lambda: parse_datetime("trade_date"),
    "_settle_ts": lambda: parse_datetime("settlement_date"),
}

REJECT_TAG_ORDER = (
    "exact_duplicate",
    "duplicate_trade_id",
    *(f"missing_{c}" for c in REQUIRED_COLUMNS),
    "invalid_side",
    "non_numeric_quantity",
    "non_numeric_price",
    "non_positive_quantity",
    "settlement_before_trade_date",
    "non_integer_quantity",
)
WARNING_TAG_ORDER = ("missing_broker", "missing_settlement_date", "unknown_asset_class")


def probe_presence(df: DataFrame, columns: Iterable[str] = PRESENCE_COLUMNS) -> dict[str, bool]:
    """Whether each column holds a non-null value anywhere in ``df``.

    One row is taken first: the columns set there are present. Each remaining
    column is probed with ``IS NOT NULL`` and ``LIMIT 1``; the filter reaches
    the Parquet scan, which skips all-null row groups from their statistics, so
    only a truly absent column costs a pass over that one column.
    """
    names = [c for c in columns if c in df.columns]
    result = {c: False for c in columns}
    first = df.select(*names).limit(1).collect()
    if not first:
        return result
    pending = []
    for c in names:
        if first[0][c] is not None:
            result[c] = True
        else:
            pending.append(c)
    for c in pending:
        result[c] = bool(df.select(c).where(F.col(c).isNotNull()).limit(1).collect())
    return result


def presence_by_batch(df: DataFrame, batch_cols: list[str], columns: Iterable[str] = PRESENCE_COLUMNS) -> DataFrame:
    """One row per batch with ``_has_<column>`` flags."""
    return df.groupBy(*batch_cols).agg(
        *[F.max(F.col(c).isNotNull() if c in df.columns else F.lit(False)).alias(f"_has_{c}") for c in columns]
    )


def later_rows(df: DataFrame, key: list[Column], order_cols: list[str], marker: str) -> DataFrame:
    """Row keys of the rows that repeat an earlier row's ``key`` (in ``order_cols`` order), with a marker.

    Keys are first aggregated to those on two or more rows, each with its
    first row (``min(struct(order))``, combined map-side, so a key holding a
    large share of the rows costs one partial row per task). Only rows of
    those keys are joined to them: adaptive execution broadcasts the repeated
    keys when they are few and otherwise splits a skewed key's partition. The
    result, usually a small share of the rows, names every later row.
    """
    names = [f"_k{i}" for i in range(len(key))]
    keyed = df.select(*order_cols, *[k.alias(n) for k, n in zip(key, names)])
    repeated = (keyed.groupBy(*names)
                .agg(F.min(F.struct(*order_cols)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).drop("_rows"))
    later = keyed.join(repeated, names).where(F.struct(*order_cols) != F.col("_first"))
    return later.select(*order_cols, F.lit(True).alias(marker))


def copy_digest(df: DataFrame, exact_exclude: Iterable[str] = (ROW_COLUMN,), batch_cols: Iterable[str] = ()) -> Column:
    """A digest of every column but ``exact_exclude`` (plus any batch column among them); see :func:`text_digest`."""
    excluded = set(exact_exclude) - set(batch_cols)
    return text_digest(c for c in df.columns if c not in excluded)


def id_key(batch_cols: Iterable[str] = ()) -> list[Column]:
    """The raw trade id (null read as ''), within each batch."""
    return [*map(F.col, batch_cols), null_as_empty("trade_id")]


def repeat_marks(df: DataFrame, order_cols: list[str], batch_cols: Iterable[str] = (),
                 exact_exclude: Iterable[str] = (ROW_COLUMN,)) -> DataFrame:
    """Row keys of the rows whose trade id appeared earlier, with ``_later_copy``: whether the whole row did.

    A copy repeats its row's trade id, so copies are looked for only among the
    rows of repeated ids, by two hashes of their columns. No step moves more of a
    row than its key, its id and those hashes.
    """
    key = id_key(batch_cols)
    names = [f"_k{i}" for i in range(len(key))]
    ids = [k.alias(n) for k, n in zip(key, names)]
    order = F.struct(*order_cols)
    repeated = df.select(*ids).groupBy(*names).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).drop("_rows")
    excluded = set(exact_exclude) - set(batch_cols)
    texts = [null_as_empty(c) for c in df.columns if c not in excluded]
    content = {"_content": F.xxhash64(*texts), "_content_2": F.xxhash64(F.lit(1), *texts)}
    rows = df.select(*order_cols, *ids, *[c.alias(n) for n, c in content.items()]).join(
        repeated.hint("shuffle_hash"), names, "left_semi")
    # Parts the rows of a frequent id among the tasks.
    rows = rows.repartition(*order_cols)
    copies = rows.groupBy(*names, *content).agg(F.min(order).alias("_first_copy"))
    first = copies.groupBy(*names).agg(F.min("_first_copy").alias("_first"))
    later = rows.join(copies, [*names, *content]).join(first, names).where(order != F.col("_first"))
    return later.select(*order_cols, (order != F.col("_first_copy")).alias("_later_copy"))


def content_rules() -> dict[str, Column]:
    """The rules after the required-field checks, in tag order, over a parsed frame.

    Each condition is null-safe in effect: a null comparison never tags.
    """
    qty, px = F.col("_qty"), F.col("_px")
    return {
        "invalid_side": filled("side") & ~strips_to("side", VALID_SIDES),
        "non_numeric_quantity": filled("quantity") & qty.isNull(),
        "non_numeric_price": filled("price") & px.isNull(),
        "non_positive_quantity": qty <= 0,
        "settlement_before_trade_date": F.col("_settle_ts") < F.col("_trade_ts"),
        "non_integer_quantity": (qty > 0) & (qty != F.floor(qty)),
    }


def rows_breaking(bronze: DataFrame, tag: str, keep: Iterable[str] = BRONZE_KEY) -> DataFrame:
    """Rows tagged by one content rule, as (row key, tag); a narrow filter with no shuffle."""
    cond = content_rules()[tag]
    return with_parsed(bronze).where(F.coalesce(cond, F.lit(False))).select(*keep, F.lit(tag).alias("tag"))


def rows_missing_fields(bronze: DataFrame, keep: Iterable[str] = BRONZE_KEY) -> DataFrame:
    """One row per (row, blank required field) with tag ``missing_<field>``."""
    tags = tag_list([F.when(blank(c), f"missing_{c}") for c in REQUIRED_COLUMNS])
    return bronze.select(*keep, tags.alias("_tags")).where(F.col("_tags") != "").select(
        *keep, F.explode(F.split("_tags", TAG_SEPARATOR)).alias("tag"))


def later_copies(bronze: DataFrame, *, order_cols: Iterable[str] = BRONZE_KEY, batch_cols: Iterable[str] = (),
                 exact_exclude: Iterable[str] = (ROW_COLUMN,)) -> DataFrame:
    """Row keys of rows equal to an earlier row in every column but ``exact_exclude`` (null equal to '')."""
    return later_rows(bronze, [copy_digest(bronze, exact_exclude, batch_cols)], list(order_cols), "_later_copy")


def later_ids(bronze: DataFrame, *, order_cols: Iterable[str] = BRONZE_KEY, batch_cols: Iterable[str] = ()) -> DataFrame:
    """Row keys of rows whose raw trade id (null equal to '') already appeared earlier in the batch."""
    return later_rows(bronze, id_key(batch_cols), list(order_cols), "_later_id")


def with_parsed(df: DataFrame) -> DataFrame:
    """Add the parsed quantity, price and dates if they are not there yet.

    Numbers are trimmed in one projection and parsed in the next, and dates
    go through :func:`with_parsed_dates`, so no trimmed text or pattern test
    is evaluated more than once per value.
    """
    if all(name in df.columns for name in PARSED_COLUMNS):
        return df
    df = df.withColumns({"_qty_text": strip("quantity"), "_px_text": strip("price")})
    df = df.withColumns({
        "_qty": quantity_from_text(F.col("_qty_text")),
        "_px": number_from_text(F.col("_px_text"), PRICE_TYPE),
    }).drop("_qty_text", "_px_text")
    return with_parsed_dates(df, {"_trade_ts": "trade_date", "_settle_ts": "settlement_date"})


def flag_trades(
    bronze: DataFrame,
    *,
    order_cols: Iterable[str] = BRONZE_KEY,
    batch_cols: Iterable[str] = (),
    exact_exclude: Iterable[str] = (ROW_COLUMN,),
    presence: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Tag every bronze row; returns bronze plus parsed values and two comma-joined tag lists.

    ``order_cols`` must identify a row and give feed order. ``batch_cols``
    splits the input into independent batches (``["source_file"]`` makes each
    file its own batch): duplicates and absent columns are then judged within
    each batch. ``exact_exclude`` lists the columns an exact copy may differ
    in. ``presence`` overrides the absent-column check for a single batch
    (``{c: True}`` for sources whose columns always exist).
    """
    order_cols = list(order_cols)
    batch_cols = list(batch_cols)
    exact_exclude = list(exact_exclude)

    # Each task builds a hash table of its marks, so whole rows are moved once and never sorted.
    marks = repeat_marks(bronze, order_cols, batch_cols, exact_exclude)
    flagged = bronze.join(marks.hint("shuffle_hash"), order_cols, "left")

    def tag_if_blank(c: str, tag: Column) -> Column:
        return F.when(filled(c), None).otherwise(tag)

    if batch_cols:
        # The tag of a blank cell is the same for all rows of a batch, so it is looked up and not worked out for each row.
        tags = [F.when(F.col(f"_has_{c}"), f"missing_{c}").otherwise(f"missing_column_{c}" if c in REQUIRED_COLUMNS else None)
                .alias(f"_tag_{c}") for c in PRESENCE_COLUMNS]
        flagged = lookup_join(flagged, presence_by_batch(bronze, batch_cols).select(*batch_cols, *tags), batch_cols)
        missing = {c: tag_if_blank(c, F.col(f"_tag_{c}")) for c in PRESENCE_COLUMNS}
    else:
        found = presence if presence is not None else probe_presence(bronze)
        missing = {c: tag_if_blank(c, F.lit(f"missing_{c}")) if found.get(c) else
                   F.lit(f"missing_column_{c}" if c in REQUIRED_COLUMNS else None).cast("string") for c in PRESENCE_COLUMNS}

    flagged = with_parsed(flagged)
    unknown = F.when(filled("asset_class") & ~strips_to("asset_class", KNOWN_ASSET_CLASSES), "unknown_asset_class")
    # A projection of its own (both are named twice below, so Spark doesn't merge it): Java compiles no code for all rules at once.
    flagged = flagged.withColumns({
        "_missing": tag_list([missing[c] for c in REQUIRED_COLUMNS]),
        "_warnings": tag_list([missing["broker"], missing["settlement_date"], unknown])})
    reject = [
        F.when(F.col("_later_copy"), "exact_duplicate"),
        F.when(F.col("_later_copy").isNotNull(), "duplicate_trade_id"),
        F.when(F.col("_missing") != "", F.col("_missing")),
    ]
    reject += [F.when(cond, tag) for tag, cond in content_rules().items()]
    flagged = flagged.withColumn("_tags", tag_list(reject))
    warn_tags = F.when((F.col("_tags") == "") & (F.col("_warnings") != ""), F.col("_warnings")).otherwise(F.lit(""))
    # Spark moves no filter on generated columns below the generator. Filters on plain tags would end up
    # below the parsing, with every rule written out again and each text parsed many times over.
    tags = F.array(F.struct(F.col("_tags").alias(REJECT_TAGS), warn_tags.alias(WARNING_TAGS)))
    return flagged.select(*bronze.columns, *PARSED_COLUMNS, F.inline(tags))


def tag_list(tags: list[Column]) -> Column:
    """Tags that apply, comma-joined in order ('' when none).

    A string rather than an array: ``concat_ws`` skips the rules that did not
    fire and stays inside whole-stage code generation, where dropping nulls
    from an array would need a lambda that does not.
    """
    return F.concat_ws(TAG_SEPARATOR, *tags)


def tags_array(c: str | Column) -> Column:
    """A tag list as an array of tags (empty for '')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, TAG_SEPARATOR))


def is_rejected() -> Column:
    return F.col(REJECT_TAGS) != ""


def is_warned() -> Column:
    return F.col(WARNING_TAGS) != ""


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(~is_rejected())


def rejected_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(is_rejected())


def warned_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(is_warned())


def tag_rows(flagged: DataFrame, tags_col: str = REJECT_TAGS, keep: Iterable[str] = BRONZE_KEY) -> DataFrame:
    """One row per (row, tag)."""
    return flagged.where(F.col(tags_col) != "").select(*keep, F.explode(F.split(tags_col, TAG_SEPARATOR)).alias("tag"))
