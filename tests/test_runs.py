"""Scheduled runs: grain, log shape, rule branches and guard invariants on the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import runs
from shelfmark.sources import SCHEMAS, Tables


@pytest.fixture(scope="module")
def snapshot(spark, sf001):
    return runs.daily_feature_snapshot(Tables(spark, sf001)).cache()


def test_snapshot_has_one_row_per_sku_row_with_stock_or_revenue(snapshot):
    n = snapshot.count()
    assert n > 0 and snapshot.select("product_id", "warehouse_id").distinct().count() == n
    assert snapshot.filter((F.col("stock") <= 0) & (F.col("nmv_120d") <= 0)).count() == 0


def test_the_pace_of_a_day_reads_a_stored_sales_fact(spark, sf001):
    uth, share, *_ = runs.pace_inputs(Tables(spark, sf001), dt.datetime(2026, 6, 30, 15))
    for part in (uth, share):
        assert not [f for f in part.inputFiles() if "order_lines" in f or "shop_orders" in f]


def _check_log(df, source):
    log_cols = [f.name for f in SCHEMAS["price_actions"].fields]
    assert df.columns[:len(log_cols)] == log_cols
    rows = df.collect()
    assert rows and all(r.source == source for r in rows)
    keys = [(r.product_id, r.warehouse_id) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        if r.current_price is not None and r.new_price is not None and r.action != "markdown":
            expect = "increase" if r.new_price > r.current_price else "decrease" if r.new_price < r.current_price else "hold"
            assert r.action == expect
    return rows


def test_daily_reset_moves_follow_the_rules(spark, snapshot):
    rows = _check_log(runs.daily_price_reset_from(snapshot), "daily")
    assert all(10 <= r.new_cart_rule <= 500 for r in rows if r.new_cart_rule is not None)
    # A hold branch never moves the price unless a guard did.
    for r in rows:
        if r.reason.endswith(":0") and not r.reason.startswith("no_stock") and not r.guards:
            assert r.new_price == pytest.approx(r.current_price) or r.current_price is None


def test_runs_hold_rows_priced_at_nothing(spark, sf001, snapshot):
    t = Tables(spark, sf001)
    free = snapshot.withColumn("price", F.lit(0.0)).withColumns({"price_tiers": F.array().cast("array<double>"), "commercial_min": F.lit(None).cast("double")})
    moves = runs.todays_moves(t.price_actions)
    fast = runs.hourly_repricing_from(free.withColumn("bench_units", F.lit(0.0)), *runs.hourly_inputs(t, runs.DEFAULT_AS_OF), moves).collect()
    assert any(r.reason == "fast_selling" for r in fast)
    assert all(r.new_price == 0 for r in fast if r.reason == "fast_selling")
    paced = runs.periodic_actions_from(free, *runs.pace_inputs(t, runs.DEFAULT_AS_OF), moves).collect()
    assert paced and all(r.new_price == 0 for r in paced)


def test_hourly_prices_keep_to_the_commercial_minimum(spark, sf001, snapshot):
    t = Tables(spark, sf001)
    raised = snapshot.withColumn("commercial_min", F.col("price") * 1.5)
    inputs = runs.hourly_inputs(t, runs.DEFAULT_AS_OF)
    rows = runs.hourly_repricing_from(raised, *inputs, runs.todays_moves(t.price_actions)).collect()
    assert rows and all(r.new_price >= 1.5 * r.current_price - 1e-9 and "commercial_minimum" in r.guards for r in rows)
