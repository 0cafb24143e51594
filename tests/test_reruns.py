"""A rerun into the same folder, odd CSV files, exact money and numbers at the edge. All trades are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import bronze, row
from tradebook.functions.numbers import parse_quantity
from tradebook.functions.dates import parse_date
from tradebook.operators.audit import table_counts
from tradebook.plans.bronze_stage import load_bronze
from tradebook.plans.stages import read_daily_summary, run_batch
from tradebook.sinks.files import read_by_file

DAY = dt.date(2026, 2, 11)
HEADER = "trade_id,side,quantity,price,notes"


def contents(spark, result):
    layout = result.layout
    tables = [read_by_file(spark, p).drop("ingested_at") for p in (layout.bronze, layout.valid_trades, layout.rejected_trades,
                                                                 layout.warnings)]
    tables += [spark.read.parquet(layout.gold("pnl_by_symbol")), read_daily_summary(spark, layout.daily_summary, DAY)]
    return [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in tables]


def test_a_rerun_equals_a_fresh_run(spark, scratch_dir):
    first = [row(1, "trades_a.csv"), row(2, "trades_a.csv", side="Hold"), row(3, "trades_b.csv"), row(4, "trades_c.csv")]
    corrected = bronze(spark, [row(1, "trades_a.csv"), row(2, "trades_a.csv"), row(4, "trades_c.csv", price="none")])
    nothing = bronze(spark, [row(9, "trades_d.csv", side="Hold")])
    run_batch(spark, bronze(spark, first), f"{scratch_dir}/again", report_date=DAY)
    for number, rows in enumerate((corrected, nothing)):
        again = run_batch(spark, rows, f"{scratch_dir}/again", report_date=DAY)
        fresh = run_batch(spark, rows, f"{scratch_dir}/fresh{number}", report_date=DAY)
        assert contents(spark, again) == contents(spark, fresh)
    assert contents(spark, again)[-1] == []


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_rows_and_columns_all_arrive(spark, scratch_dir):
    folder = f"{scratch_dir}/landing.v2"
    extra = [f"attr_{i}" for i in range(80)]
    write(folder, "trades_wide.csv", ",".join(["trade_id", *extra, "side"]) + "\n" + ",".join(["T1", *"x" * 80, "Buy"]) + "\n")
    write(folder, "trades_odd.csv", HEADER + '\nT2,Buy,1,2,"two\nlines"\n,,,,\nT3,Sell,1,2,\n\n')
    rows = load_bronze(spark, "csv", folder).select("trade_id", "side", "notes", "attr_79").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("T1", "Buy", None, "x"), ("T2", "Buy", "two\nlines", None), ("", "", "", None), ("T3", "Sell", "", None)], key=str)


def test_missing_input_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        load_bronze(spark, "csv", scratch_dir)
    with pytest.raises(FileNotFoundError):
        load_bronze(spark, "csv", f"{scratch_dir}/trades_none.csv")


@pytest.mark.parametrize("text,positive,whole", [("1e-30", True, False), ("0e5", False, True), ("1e-20000000", True, False),
                                                 ("-1e-30", False, False), ("5e3", True, True), ("5e0000", True, True), ("5e-0001", True, False)])
def test_tiny_quantities_keep_their_sign(spark, text, positive, whole):
    q = parse_quantity(F.lit(text))
    assert tuple(spark.range(1).select(q > 0, q == F.floor(q)).first()) == (positive, whole)


def test_long_fractions_of_seconds_are_dates(spark):
    assert spark.range(1).select(parse_date(F.lit("2026-02-11T23:59:59.999999999999"))).first()[0] == DAY


def test_second_sixty_is_no_time(spark):
    texts = ["2026-02-11 23:59:60", "2026-02-11T10:00:60.5", "2026-02-11 23:59:59"]
    assert [spark.range(1).select(parse_date(F.lit(t))).first()[0] for t in texts] == [None, None, DAY]


def test_table_counts(spark):
    tables = {"full": spark.range(3), "none": spark.range(0)}
    assert {tuple(r) for r in table_counts(tables).collect()} == {("full", 3, False, False), ("none", 0, True, False)}
    assert all(r.passed for r in table_counts(tables, ["none"]).collect())
