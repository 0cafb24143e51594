"""Readers: landing CSV files by header name, workbook files, database rows as text."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tradebook.sources.database import render_as_text
from tradebook.sources.landing_csv import read_landing_csv

STANDARD = ("trade_id,trade_date,settlement_date,trader,counterparty,asset_class,symbol,side,quantity,price,"
            "currency,broker,status")


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_columns_are_matched_by_header_name(spark, scratch_dir):
    # Made-up trades; the second file lists its columns in another order and lacks broker and status.
    write(scratch_dir, "trades_20260401_tst_000001.csv",
          STANDARD + "\nTRD-1,2026-04-01,2026-04-03, Ada Example ,Bank,Equity,ABCD,Buy,5000,213.45,USD,BRK,Pending\n")
    write(scratch_dir, "trades_20260402_tst_000002.csv",
          "symbol,trade_id,side,quantity,price,currency,trade_date,settlement_date,trader,counterparty,asset_class\n"
          "WXYZ,TRD-2,Sell,10,1.5,EUR,2026-04-02,,Bo Example,\"Bank, Ltd\",FX\n")
    write(scratch_dir, "positions_20260402.csv", "x,y\n1,2\n")
    rows = {r.trade_id: r for r in read_landing_csv(spark, scratch_dir).collect()}
    assert set(rows) == {"TRD-1", "TRD-2"}
    first, second = rows["TRD-1"], rows["TRD-2"]
    assert (first.source_file, first.row_no, first.trader, first.status) == (
        "trades_20260401_tst_000001.csv", 1, " Ada Example ", "Pending")
    assert (second.symbol, second.side, second.counterparty, second.settlement_date) == ("WXYZ", "Sell", "Bank, Ltd", "")
    assert second.broker is None and second.status is None and second.notes is None


def test_csv_line_numbers_survive_file_splits(spark, scratch_dir):
    lines = [STANDARD + ",notes"]
    lines += [f"TRD-{i},2026-04-01,2026-04-03,Ada,Bank,Equity,ABCD,Buy,{i},1.5,USD,BRK,Pending,{'n' * 40}"
              for i in range(1, 3001)]
    write(scratch_dir, "trades_20260401_big_000001.csv", "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_landing_csv(spark, scratch_dir)
        assert df.rdd.getNumPartitions() > 1
        got = [(r.row_no, r.trade_id) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == [(i, f"TRD-{i}") for i in range(1, 3001)]


def xlsx(path, sheets, shared):
    """Write a minimal workbook: ``sheets`` is a list of (name, xml rows); text cells index ``shared``."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="x"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
                                    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="4"/>'
                                    "</cellXfs></styleSheet>")


@pytest.mark.parametrize("value,text", [
    (213.45, "213.45"), (0.6321, "0.6321"), (310.0, "310.0"), (1e-4, "0.0001"), (12345678.5, "12345678.5"),
    (1e7, "10000000.0"), (None, None),
])
def test_database_doubles_as_shortest_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "price double")
    assert render_as_text(df).first()["price"] == text


def test_database_instants_dates_and_integers(spark):
    instant = dt.datetime(2026, 1, 5, 12, 9, 49, 199221, tzinfo=dt.timezone.utc)
    whole = dt.datetime(2026, 1, 5, 8, 7, 35, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, dt.date(2026, 1, 5), instant), (8, None, whole)],
                               "booking_seq bigint, trade_date date, booked_at timestamp")
    got = [tuple(r) for r in render_as_text(df).orderBy(F.col("booking_seq")).collect()]
    assert got == [("7", "2026-01-05", "2026-01-05 12:09:49.199221"), ("8", None, "2026-01-05 08:07:35")]


def test_folder_with_csv_and_workbook_combines_by_name(spark, scratch_dir):
    from tradebook.plans.bronze_stage import read_directory

    write(scratch_dir, "trades_20260401_tst_000001.csv",
          STANDARD + "\nTRD-1,2026-04-01,2026-04-03,Ada,Bank,Equity,ABCD,Buy,5000,213.45,USD,BRK,Pending\n")
    shared = ["trade_id", "side", "WBK-1", "Sell"]
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="s"><v>3</v></c></row>')
    xlsx(os.path.join(scratch_dir, "trades_20260402_wb_00001.xlsx"), [("Trades", rows)], shared)
    got = {r.trade_id: r for r in read_directory(spark, scratch_dir, csv_pattern="trades_*.csv").collect()}
    assert set(got) == {"TRD-1", "WBK-1"}
    assert (got["WBK-1"].source_file, got["WBK-1"].side, got["WBK-1"].trader) == (
        "trades_20260402_wb_00001.xlsx", "Sell", None)
    assert got["TRD-1"].broker == "BRK"


def test_end_of_day_from_a_csv_folder(spark, scratch_dir):
    from tradebook.plans.end_of_day import run_end_of_day
    from tradebook.plans.stages import RejectionGateError

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    write(landing, "trades_20260401_tst_000001.csv",
          STANDARD + "\nTRD-1,2026-04-01,2026-04-03,Ada,Bank,Equity,ABCD,Buy,5000,213.45,USD,BRK,Pending"
                     "\nTRD-2,2026-04-01,2026-04-03,Ada,Bank,Equity,ABCD,buy,10,2.5,USD,BRK,Pending\n")
    with pytest.raises(RejectionGateError):
        run_end_of_day(spark, f"{scratch_dir}/gated", path=landing, pattern="trades_*.csv")
    result = run_end_of_day(spark, f"{scratch_dir}/run", path=landing, pattern="trades_*.csv",
                            fail_on_validation_error=False)
    assert result.summary_row()["valid_count"] == 1 and result.summary_row()["rejected_count"] == 1
    with pytest.raises(ValueError):
        run_end_of_day(spark, f"{scratch_dir}/bad", source_type="ftp", path=landing)
