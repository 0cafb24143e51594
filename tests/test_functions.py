"""Scalar expressions: trimming, number and date parsing, report text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradebook.functions import blank, parse_datetime, parse_price, parse_quantity, reconcile_message, strip
from tradebook.functions.text import UNICODE_WHITESPACE, strips_to


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_is_python_isspace():
    assert UNICODE_WHITESPACE == "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


@pytest.mark.parametrize("text,expected", [
    (" Buy", "Buy"), ("\tTRD-1\xa0", "TRD-1"), ("　x ", "x"), ("a b", "a b"), ("", ""),
])
def test_strip_removes_unicode_space(spark, text, expected):
    assert one(spark, strip, text) == expected


@pytest.mark.parametrize("text,expected", [(None, True), ("", True), (" \t\xa0", True), ("x", False)])
def test_blank(spark, text, expected):
    assert one(spark, blank, text) is expected


@pytest.mark.parametrize("text,expected", [
    ("5e3", Decimal("5000")), ("2500.00", Decimal("2500")), (" 300 ", Decimal("300")), ("1e2", Decimal("100")),
    ("-0.0001", Decimal("-0.0001")), ("12.5", Decimal("12.5")), (".5", Decimal("0.5")), ("+7", Decimal("7")),
    ("1,000", None), ("$12.50", None), ("1.2.3", None), ("abc", None), ("N/A", None), ("NaN", None),
    ("inf", None), ("Infinity", None), ("0x10", None), ("5d", None), ("", None), (None, None),
    ("1e18", None), ("999999999999999999", Decimal("999999999999999999")),
])
def test_quantity_numbers(spark, text, expected):
    got = one(spark, parse_quantity, text)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("text,expected", [
    ("213.45", Decimal("213.45")), ("0.123456785", Decimal("0.12345679")), ("-1", Decimal("-1")),
    ("9999999999.99", Decimal("9999999999.99")), ("1e10", None), ("12,5", None),
])
def test_price_numbers(spark, text, expected):
    got = one(spark, parse_price, text)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-28", dt.datetime(2026, 3, 28)),
    (" 2026-03-28\t", dt.datetime(2026, 3, 28)),
    ("2026-03-28T10:56", dt.datetime(2026, 3, 28, 10, 56)),
    ("2026-03-28 10:56:07", dt.datetime(2026, 3, 28, 10, 56, 7)),
    ("2026-03-28T10:56:07.25", dt.datetime(2026, 3, 28, 10, 56, 7, 250000)),
    ("20260328", dt.datetime(2026, 3, 28)),
    ("03/28/2026", dt.datetime(2026, 3, 28)),
    ("2026-02-31", None), ("2026-02-28T25:00", None), ("not-a-date", None), ("28/03/2026", None),
    ("2026-3-28", None), ("", None), (None, None), ("2026-03-28x", None),
])
def test_dates(spark, text, expected):
    assert one(spark, parse_datetime, text) == expected


def reconcile(spark, b, v, r):
    df = spark.createDataFrame([(b, v, r)], "b bigint, v bigint, r bigint")
    return df.select(reconcile_message(F.col("b"), F.col("v"), F.col("r")).alias("m")).first()["m"]


def test_reconcile_pass_message(spark):
    assert reconcile(spark, 1234567, 1000000, 234567) == (
        "PASS — all 1,234,567 bronze rows accounted for (1,000,000 valid / 234,567 rejected, 81.0% valid rate).")


def test_reconcile_rate_rounds_half_even_on_binary_value(spark):
    # 100 * 1 / 16 = 6.25 exactly, which rounds to 6.2.
    assert "6.2% valid rate" in reconcile(spark, 16, 1, 15)


def test_reconcile_empty_batch(spark):
    assert reconcile(spark, 0, 0, 0) == "PASS — all 0 bronze rows accounted for (0 valid / 0 rejected, 0.0% valid rate)."


def test_reconcile_fail_message(spark):
    assert reconcile(spark, 1000, 900, 75) == "FAIL — 1,000 bronze rows but only 975 silver rows (25 unaccounted)."


def test_texts_with_white_space_of_any_kind(spark):
    texts = ["Buy", " Buy　", " Buy\n", "Buy\n\n", "Buys", "B uy", "é ", "​", "\x1f ", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("t", strip("t"), blank("t"), strips_to("t", ["Buy", "Sell"])).collect()
    for text, stripped, empty, named in found:
        assert stripped == (None if text is None else text.strip())
        assert empty == (text is None or not text.strip())
        assert named == (None if text is None else text.strip() in ("Buy", "Sell"))
