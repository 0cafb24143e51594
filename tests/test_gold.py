"""P&L and position aggregates: sign conventions, zero fill, weighted prices, snapshot dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import bronze, row
from tradebook.operators import pnl, positions
from tradebook.operators.ranking import global_rank, top_k
from tradebook.plans.batch import TradeBatch


def silver(spark, rows):
    return TradeBatch(bronze(spark, rows)).silver


def first(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_net_pnl_by_symbol_is_sell_minus_buy(spark):
    s = silver(spark, [row(1, quantity="8", price="12.5"), row(2, side="Sell", quantity="3", price="71.20000001")])
    r = first(pnl.pnl_by_symbol(s))
    assert (float(r.buy_notional), float(r.sell_notional), float(r.total_notional)) == (100.0, 213.60000003, 313.60000003)
    assert str(r.net_pnl) == "113.60000003" and r.trade_count == 2


@pytest.mark.parametrize("side,expected", [("Buy", 287.0), ("Sell", -287.0)])
def test_net_pnl_by_trader_is_buy_minus_sell(spark, side, expected):
    r = first(pnl.pnl_by_trader(silver(spark, [row(1, side=side, quantity="14", price="20.5")])))
    assert float(r.net_pnl) == expected


def test_empty_side_sums_are_zero(spark):
    r = first(pnl.pnl_by_symbol(silver(spark, [row(1, quantity="2", price="10")])))
    assert float(r.sell_notional) == 0.0


def test_summary_and_trader_totals_agree_with_symbol_totals(spark):
    rows = [row(1, quantity="3", price="10.5"), row(2, side="Sell", quantity="7", price="2.25", symbol="EUR/USD",
                                                      asset_class="FX", currency="EUR", trader="Bo Example"),
            row(3, side="Sell", quantity="1", price="99.99")]
    s = silver(spark, rows)
    by_symbol = sum(float(r.net_pnl) for r in pnl.pnl_by_symbol(s).collect())
    by_trader = sum(float(r.net_pnl) for r in pnl.pnl_by_trader(s).collect())
    summary = sum(float(r.net_pnl) for r in pnl.pnl_summary(s).collect())
    assert by_symbol == pytest.approx(-by_trader) and by_trader == pytest.approx(summary)


def test_positions_net_and_weighted_prices(spark):
    rows = [row(1, quantity="30", price="12"), row(2, quantity="50", price="16"),
            row(3, side="Sell", quantity="95", price="7.25")]
    r = first(positions.positions_by_trader(silver(spark, rows)))
    assert (r.buy_qty, r.sell_qty, r.net_position) == (80, 95, -15)
    assert r.avg_buy_price == pytest.approx(14.5)
    assert r.avg_sell_price == pytest.approx(7.25)


def test_no_sells_gives_null_average_sell_price(spark):
    r = first(positions.positions_by_trader(silver(spark, [row(1)])))
    assert r.avg_sell_price is None and r.sell_qty == 0


def test_flat_positions_are_kept(spark):
    s = silver(spark, [row(1, quantity="10"), row(2, side="Sell", quantity="10")])
    r = first(positions.net_positions(s))
    assert r.net_position == 0 and r.trade_count == 2


def test_snapshot_date_defaults_to_latest_trade_date(spark):
    s = silver(spark, [row(1, trade_date="2026-03-27"), row(2, trade_date="2026-03-30", symbol="WXYZ"),
                       row(3, trade_date="not-a-date", symbol="WXYZ")])
    dates = {r.as_of_date for r in positions.position_snapshot(s).collect()}
    assert dates == {dt.date(2026, 3, 30)}
    given = {r.as_of_date for r in positions.position_snapshot(s, dt.date(2026, 1, 2)).collect()}
    assert given == {dt.date(2026, 1, 2)}


def test_position_history_running_sum(spark):
    s = silver(spark, [row(1, trade_date="2026-03-27", quantity="10"),
                       row(2, trade_date="2026-03-30", side="Sell", quantity="4"),
                       row(3, trade_date="2026-03-30", quantity="1"),
                       row(4, trade_date="bad", quantity="1000")])
    got = [(r.trade_date, r.day_net, r.net_position, r.trade_count)
           for r in positions.position_history(s).orderBy("trade_date").collect()]
    assert got == [(dt.date(2026, 3, 27), 10, 10, 1), (dt.date(2026, 3, 30), -3, 7, 2)]


def test_top_k_breaks_ties_by_keys(spark):
    df = spark.createDataFrame([("B", 5.0), ("A", -5.0), ("C", 1.0)], "symbol string, net_pnl double")
    got = [r.symbol for r in top_k(df, [F.abs("net_pnl").desc(), F.col("symbol")], 2).collect()]
    assert got == ["A", "B"]


def test_global_rank_is_dense_and_total_across_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).repartition(7)
    ranked = global_rank(df, [F.col("v").desc()], "rank")
    got = sorted((r.rank, r.v) for r in ranked.collect())
    assert got == [(i + 1, 499 - i) for i in range(500)]
