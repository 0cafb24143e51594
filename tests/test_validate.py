"""Validation rules on small hand-built batches (each case changes one field of a good row)."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from builders import bronze, plan_text, row
from tradebook.columns import REJECT_TAGS, WARNING_TAGS
from tradebook.functions.formatting import reject_text
from tradebook.operators.validate import PRESENCE_COLUMNS, REJECT_TAG_ORDER, later_copies, later_ids, rows_breaking, valid_rows, \
    warned_rows
from tradebook.plans.batch import TradeBatch


def flag(spark, rows, drop=(), per_file=False):
    flagged = TradeBatch(bronze(spark, rows, drop), per_file=per_file).flagged
    return {(r["source_file"], r["row_no"]): (r[REJECT_TAGS], r[WARNING_TAGS]) for r in flagged.collect()}


def tags(result, n, source_file="trades_20260401_tst_000001.csv"):
    return result[(source_file, n)][0]


def warnings(result, n, source_file="trades_20260401_tst_000001.csv"):
    return result[(source_file, n)][1]


def test_good_row_is_valid(spark):
    assert flag(spark, [row(1)]) == {("trades_20260401_tst_000001.csv", 1): ("", "")}


def test_exact_copy_gets_both_duplicate_tags(spark):
    first, copy = row(1), row(2, trade_id="TRD-001")
    result = flag(spark, [first, copy])
    assert tags(result, 1) == ""
    assert tags(result, 2) == "exact_duplicate,duplicate_trade_id"


def test_same_id_other_price_is_duplicate_id_only(spark):
    result = flag(spark, [row(1), row(2, trade_id="TRD-001", price="99.5")])
    assert tags(result, 2) == "duplicate_trade_id"


def test_copy_in_a_later_file_is_duplicate_id_only(spark):
    result = flag(spark, [row(1), row(1, source_file="trades_20260402_tst_000002.csv")])
    assert tags(result, 1, "trades_20260402_tst_000002.csv") == "duplicate_trade_id"


def test_feed_order_is_file_then_row_not_input_order(spark):
    late = row(1, source_file="trades_20260402_tst_000002.csv", trade_id="TRD-009")
    early = row(5, trade_id="TRD-009")
    result = flag(spark, [late, early])
    assert tags(result, 5) == ""
    assert tags(result, 1, "trades_20260402_tst_000002.csv") == "duplicate_trade_id"


def test_ids_compare_untrimmed_and_null_equals_empty(spark):
    result = flag(spark, [row(1, trade_id="TRD-7"), row(2, trade_id=" TRD-7"), row(3, trade_id=""),
                          row(4, trade_id=None, price="1.5"), row(5, trade_id="", price="2.5"),
                          row(6, trade_id=None)])
    assert tags(result, 2) == ""
    assert tags(result, 3) == "missing_trade_id"
    assert tags(result, 4) == "duplicate_trade_id,missing_trade_id"
    assert tags(result, 5) == "duplicate_trade_id,missing_trade_id"
    assert tags(result, 6) == "exact_duplicate,duplicate_trade_id,missing_trade_id"


def test_first_row_with_an_id_wins_even_if_invalid(spark):
    result = flag(spark, [row(1, trader=""), row(2, trade_id="TRD-001")])
    assert tags(result, 1) == "missing_trader"
    assert tags(result, 2) == "duplicate_trade_id"


@pytest.mark.parametrize("field", ["trade_id", "trade_date", "trader", "counterparty", "asset_class", "symbol",
                                   "side", "quantity", "price", "currency"])
def test_blank_required_field(spark, field):
    result = flag(spark, [row(1, **{field: " \t"}), row(2)])
    assert tags(result, 1) == f"missing_{field}"


@pytest.mark.parametrize("side,expected", [
    ("buy", "invalid_side"), ("BUY", "invalid_side"), ("SELL", "invalid_side"), ("Short", "invalid_side"),
    ("B", "invalid_side"), (" Buy", ""), ("Sell\xa0", ""),
])
def test_side_is_case_sensitive(spark, side, expected):
    assert tags(flag(spark, [row(1, side=side)]), 1) == expected


@pytest.mark.parametrize("changes,expected", [
    ({"quantity": "abc"}, "non_numeric_quantity"),
    ({"price": "N/A"}, "non_numeric_price"),
    ({"quantity": "1,000", "price": "$12.50"}, "non_numeric_quantity,non_numeric_price"),
    ({"quantity": "0"}, "non_positive_quantity"),
    ({"quantity": "-500"}, "non_positive_quantity"),
    ({"quantity": "-0.0"}, "non_positive_quantity"),
    ({"quantity": "12.5"}, "non_integer_quantity"),
    ({"quantity": "2500.00"}, ""),
    ({"quantity": "5e3"}, ""),
    ({"price": "0"}, ""),
    ({"price": "-12.5"}, ""),
])
def test_numbers(spark, changes, expected):
    assert tags(flag(spark, [row(1, **changes)]), 1) == expected


@pytest.mark.parametrize("trade_date,settlement_date,expected", [
    ("2026-03-28", "2026-03-27", "settlement_before_trade_date"),
    ("2026-03-28", "2026-03-28", ""),
    ("2026-03-28T10:00", "2026-03-28", "settlement_before_trade_date"),
    ("20260328", "03/27/2026", "settlement_before_trade_date"),
    ("not-a-date", "2026-03-27", ""),
    ("2026-02-31", "2026-01-01", ""),
])
def test_settlement_before_trade(spark, trade_date, settlement_date, expected):
    result = flag(spark, [row(1, trade_date=trade_date, settlement_date=settlement_date)])
    assert tags(result, 1) == expected


def test_tags_accumulate_in_rule_order(spark):
    result = flag(spark, [row(1), row(2, trade_id="TRD-001", trader="", side="SELL", quantity="12.5",
                                    price="x", settlement_date="2026-02-02")])
    got = tags(result, 2).split(",")
    assert got == ["duplicate_trade_id", "missing_trader", "invalid_side", "non_numeric_price",
                   "settlement_before_trade_date", "non_integer_quantity"]
    assert got == [t for t in REJECT_TAG_ORDER if t in got]


def test_warnings_on_valid_rows_only(spark):
    result = flag(spark, [row(1, broker=""), row(2, settlement_date=" "), row(3, asset_class="Crypto"),
                          row(4, asset_class="FX "), row(5, asset_class="equity"),
                          row(6, broker="", side="SHORT")])
    assert warnings(result, 1) == "missing_broker"
    assert warnings(result, 2) == "missing_settlement_date"
    assert warnings(result, 3) == "unknown_asset_class"
    assert warnings(result, 4) == ""
    assert warnings(result, 5) == "unknown_asset_class"
    assert (tags(result, 6), warnings(result, 6)) == ("invalid_side", "")


def test_absent_required_column_rejects_every_row(spark):
    result = flag(spark, [row(1), row(2)], drop=("currency",))
    assert tags(result, 1) == "missing_column_currency"
    assert tags(result, 2) == "missing_column_currency"


def test_absent_optional_columns_do_not_warn(spark):
    result = flag(spark, [row(1)], drop=("broker", "settlement_date", "status"))
    assert result[("trades_20260401_tst_000001.csv", 1)] == ("", "")


def test_per_file_batches(spark):
    a = "trades_20260401_tst_000001.csv"
    b = "trades_20260402_tst_000002.csv"
    rows = [row(1, source_file=a), row(2, source_file=a, broker=None),
            row(1, source_file=b, broker=None, currency=None), row(2, source_file=b, broker=None, currency=None)]
    whole = flag(spark, rows)
    per_file = flag(spark, rows, per_file=True)
    assert tags(whole, 1, b) == "duplicate_trade_id,missing_currency"
    assert tags(whole, 2, b) == "duplicate_trade_id,missing_currency"
    assert tags(per_file, 1, b) == "missing_column_currency"
    assert tags(per_file, 2, b) == "missing_column_currency"
    assert warnings(whole, 2, a) == "missing_broker"
    assert warnings(per_file, 2, a) == "missing_broker"


def test_reason_text(spark):
    df = spark.createDataFrame([("exact_duplicate,duplicate_trade_id",), ("",)], "t string")
    got = [r[0] for r in df.select(reject_text(F.col("t"))).collect()]
    assert got == ["|REJECT:exact_duplicate|REJECT:duplicate_trade_id", ""]


def test_single_rule_queries_agree_with_full_flagging(spark):
    rows = [row(1), row(2, trade_id="TRD-001"), row(3, side="sell"), row(4, quantity="0.5"), row(5, price="?")]
    df = bronze(spark, rows)
    flagged = TradeBatch(df).flagged
    for tag in ("invalid_side", "non_integer_quantity", "non_numeric_price"):
        expected = {r["row_no"] for r in flagged.where(F.col(REJECT_TAGS).contains(tag)).collect()}
        assert {r["row_no"] for r in rows_breaking(df, tag).collect()} == expected
    assert {r["row_no"] for r in later_ids(df).collect()} == {2}
    assert {r["row_no"] for r in later_copies(df).collect()} == {2}


def test_flagging_plan_has_no_window_and_no_python(spark):
    df = bronze(spark, [row(1), row(2, trade_id="TRD-001")])
    plan = plan_text(TradeBatch(df).flagged)
    assert "Window" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_duplicate_checks_move_whole_rows_once(spark):
    """With no broadcast to hide a shuffle, only the join back carries the text columns."""
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {s: spark.conf.get(s, None) for s in settings}
    for s in settings:
        spark.conf.set(s, "-1")
    try:
        df = bronze(spark, [row(n) for n in range(1, 40)])
        plan = plan_text(TradeBatch(df, presence=dict.fromkeys(PRESENCE_COLUMNS, True)).flagged)
    finally:
        for s, value in before.items():
            spark.conf.unset(s) if value is None else spark.conf.set(s, value)
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?)\), ", plan, re.M)
    assert exchanges
    assert sum("counterparty#" in carried for carried, _ in exchanges) == 1
    assert not any("counterparty" in key or "price" in key for _, key in exchanges)
    sorts = re.findall(r"^\(\d+\) Sort\nInput \[\d+\]: \[(.*)\]", plan, re.M)
    assert sorts
    assert not any("counterparty#" in carried for carried in sorts)


def test_copies_are_told_apart_from_amended_rows_of_the_same_id(spark):
    rows = [row(1, trade_id=""), row(2, trade_id=None), row(3, trade_id="", price="9"), row(4, trade_id="", price="9"),
            row(5, trader="ab", counterparty="c", trade_id="X"), row(6, trader="a", counterparty="bc", trade_id="X")]
    flagged = flag(spark, rows)
    got = {n: tags(flagged, n).split(",")[:2] for n in range(1, 7)}
    assert got[2] == ["exact_duplicate", "duplicate_trade_id"] and got[4] == got[2]
    assert got[3][0] == "duplicate_trade_id" and got[6] == ["duplicate_trade_id"]
    assert got[1] == ["missing_trade_id"] and got[5] == [""]


def test_filtering_by_outcome_parses_no_text_again(spark):
    flagged = TradeBatch(bronze(spark, [row(1), row(2, side="Hold")])).flagged
    patterns = plan_text(flagged).count("RLIKE")
    assert [plan_text(rows).count("RLIKE") for rows in (valid_rows(flagged), warned_rows(flagged))] == [patterns] * 2


@pytest.mark.parametrize("per_file", [False, True])
def test_java_compiles_the_code_of_all_rules(spark, per_file):
    """Java only interprets methods of more than 8000 bytes, which takes several times as long."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = plan_text(TradeBatch(bronze(spark, [row(1)]).withColumn("extras", F.lit("")), per_file=per_file).flagged, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
