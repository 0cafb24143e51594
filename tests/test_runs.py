"""Stored runs: stages, the rejection gate, reprocessing a file, daily bundles, publishing, the ledger cycle."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import bronze, row
from tradebook.operators.audit import reconcile_layers
from tradebook.plans.stages import RejectionGateError, RunLayout, gold_stage, operator_summary, run_batch, silver_stage
from tradebook.sinks.files import read_by_file

A = "trades_20260401_tst_000001.csv"
B = "trades_20260402_tst_000002.csv"


def two_files(spark):
    return bronze(spark, [row(1, source_file=A), row(2, source_file=A, side="buy"), row(3, source_file=A, broker=""),
                          row(1, source_file=B, trade_id="TRD-001"), row(2, source_file=B, quantity="7", trade_id="TRD-020")])


def rows_of(spark, path):
    return sorted((r.source_file, r.row_no) for r in read_by_file(spark, path).collect())


def test_batch_writes_every_layer_and_reconciles(spark, scratch_dir):
    result = run_batch(spark, two_files(spark), scratch_dir)
    assert result.counts == {"bronze": 5, "valid": 3, "rejected": 2, "warnings": 1}
    layout = result.layout
    check = reconcile_layers(read_by_file(spark, layout.bronze), read_by_file(spark, layout.valid_trades),
                             read_by_file(spark, layout.rejected_trades)).first()
    assert check.passed and check.unaccounted == 0
    assert set(result.gold_counts) == {"pnl_by_symbol", "pnl_by_trader", "pnl_summary", "net_positions",
                                       "position_snapshot"}
    rejected = {r.row_no: r._validation_issues for r in read_by_file(spark, layout.rejected_trades).collect()}
    assert rejected == {2: "|REJECT:invalid_side", 1: "|REJECT:duplicate_trade_id"}


def test_rerun_gives_the_same_tables(spark, scratch_dir):
    first = run_batch(spark, two_files(spark), scratch_dir)
    before = rows_of(spark, first.layout.valid_trades)
    second = run_batch(spark, two_files(spark), scratch_dir)
    assert second.counts == first.counts and rows_of(spark, second.layout.valid_trades) == before


def test_gate_stops_before_any_write(spark, scratch_dir):
    layout = RunLayout(scratch_dir)
    with pytest.raises(RejectionGateError) as gate:
        silver_stage(spark, two_files(spark), layout, fail_on_validation_error=True)
    assert gate.value.rejected_count == 2
    assert gate.value.summary == ["duplicate_trade_id: 1 row(s)", "invalid_side: 1 row(s)"]
    assert not os.path.exists(os.path.join(scratch_dir, "silver"))


def test_gate_passes_a_clean_batch(spark, scratch_dir):
    out = silver_stage(spark, bronze(spark, [row(1), row(2)]), RunLayout(scratch_dir))
    assert out.counts["valid"] == 2


def test_empty_outputs_keep_their_schema(spark, scratch_dir):
    out = silver_stage(spark, bronze(spark, [row(1)]), RunLayout(scratch_dir), fail_on_validation_error=False)
    rejected = read_by_file(spark, RunLayout(scratch_dir).rejected_trades)
    assert out.counts["rejected"] == 0 and "_validation_issues" in rejected.columns


def test_daily_summary_replaces_only_its_date(spark, scratch_dir):
    layout = RunLayout(scratch_dir)
    silver = silver_stage(spark, two_files(spark), layout, fail_on_validation_error=False).valid_trades
    gold_stage(spark, silver, layout, report_date=dt.date(2026, 4, 1))
    gold_stage(spark, silver, layout, report_date=dt.date(2026, 4, 2), outputs=["pnl"])
    bundle = spark.read.parquet(layout.daily_summary)
    per_date = {(r.report_date, r.dataset) for r in bundle.select("report_date", "dataset").distinct().collect()}
    assert (dt.date(2026, 4, 1), "position_snapshot") in per_date
    assert (dt.date(2026, 4, 2), "position_snapshot") not in per_date
    assert (dt.date(2026, 4, 2), "pnl_summary") in per_date


def test_unknown_gold_format_is_an_error(spark, scratch_dir):
    with pytest.raises(ValueError):
        gold_stage(spark, bronze(spark, [row(1)]), RunLayout(scratch_dir), fmt="xlsx")
    with pytest.raises(ValueError):
        gold_stage(spark, bronze(spark, [row(1)]), RunLayout(scratch_dir), fmt="database")


def listing(spark):
    names = [A, B, "trades_20260403_tst_000003.csv", "trades_20260403.csv.tmp", "positions_20260403.csv"]
    return spark.createDataFrame([(f"/landing/{n}", n) for n in names], "path string, file_name string")


def history(spark):
    rows = [("file:/landing/" + A, "success"), ("/landing/" + B, "failed"), ("/landing/" + B, "dry_run")]
    df = spark.createDataFrame(rows, "source_file string, status string")
    return df.select("source_file", F.current_timestamp().alias("triggered_at"), F.lit(False).alias("dry_run"),
                     F.lit(None).cast("bigint").alias("run_id"), "status", F.lit(None).alias("quality_report"),
                     F.lit(None).alias("reconciliation"), F.lit(None).cast("string").alias("error"),
                     F.lit(None).cast("timestamp").alias("completed_at"))


def test_summary_for_operators(spark, scratch_dir):
    rows = [row(1), row(2, side="Hold"), row(3, side="Hold", price="n/a"), row(4, broker="")]
    result = run_batch(spark, bronze(spark, rows), scratch_dir)
    (found,) = operator_summary(spark, result, "/data/trades").collect()
    assert tuple(found) == (
        "/data/trades", 4, 2, 2, 1,
        "pnl_by_symbol=1,pnl_by_trader=1,pnl_summary=1,net_positions=1,position_snapshot=1",
        "REJECT:invalid_side: 2 row(s)\nREJECT:non_numeric_price: 1 row(s)")
