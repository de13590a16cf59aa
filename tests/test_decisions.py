"""Price and cart decisions on hand-built rows, and grain checks on the small tables."""

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import decisions as dc

LADDER = [10.0, 10.25, 11.0, 12.0]


def _step(spark, price, n, *, ladder=LADDER, wac=9.0, tm=0.1, gap=0.25, cap=False):
    df = spark.createDataFrame([(price, ladder, n, wac, tm)],
                               "price double, ladder array<double>, n int, wac double, tm double")
    col = dc.step_price(F.col("price"), F.col("ladder"), F.col("n"), F.col("wac"), F.col("tm"),
                        min_gap=gap, cap_cuts=cap)
    return df.select(col.alias("p")).collect()[0].p


def test_raise_skips_tiers_within_the_gap(spark):
    assert _step(spark, 10.0, 1) == 11.0           # 10.25 is not more than 0.25 away
    assert _step(spark, 10.0, 1, gap=0.0) == 10.25
    assert _step(spark, 10.0, 2) == 12.0


def test_raise_beyond_the_top_adds_a_mean_margin_step(spark):
    m_lo, m_hi = 1 - 9 / 10, 1 - 9 / 12
    step = (m_hi - m_lo) / 3
    expected = round(9 / (1 - (m_hi + step)) * 4) / 4
    assert _step(spark, 12.0, 1) == expected


def test_cuts_land_on_the_top_tier_and_stop_at_the_bottom(spark):
    assert _step(spark, 14.0, -1) == 12.0
    assert _step(spark, 11.0, -1) == 10.25
    assert _step(spark, 10.0, -3) == 10.0
    assert _step(spark, 11.0, 0) == 11.0


def test_periodic_cut_is_capped(spark):
    # max(0.3 * 0.1, 1%) = 3% of 12 = 0.36: the cut stops at 11.64, rounded to 11.75.
    assert _step(spark, 12.0, -2, gap=0.5, cap=True) == 11.75


def test_empty_ladder_keeps_price(spark):
    assert _step(spark, 10.1, 1, ladder=[]) == 10.1


def test_cart_reset_branches(spark):
    rows = spark.createDataFrame(
        [(1, 7, 1, 0, 0.0, 0.0, None, None), (2, 7, 1, 5, 5.0, 1.0, "On Track", "On Track"),
         (3, 7, 1, 50, 5.0, 10.0, "Star Performer", "Over Achiever"), (4, 7, 1, 50, 5.0, 10.0, "On Track", "Critical"),
         (5, 7, 1, 50, 5.0, 10.0, "On Track", "Critical")],
        "product_id long, warehouse_id long, cohort_id long, stock long, in_stock_rr double, doh double, "
        "status string, yesterday_status string")
    pct = spark.createDataFrame([(1, p, 5.0, 12.0, 20.0, 600.0, 23.4) for p in (1, 2, 3, 4)],
                                "cohort_id long, product_id long, p25 double, p50 double, p75 double, p95 double, "
                                "layer_1 double")
    got = {r.product_id: (r.reason, r.cart_rule) for r in dc.daily_cart_reset_from(rows, pct).collect()}
    assert got == {1: ("no_stock_or_demand", 500), 2: ("low_stock", 12), 3: ("above_track", 500),
                   4: ("normal", 23), 5: ("normal", 10)}


def test_markdown_respects_cost_floor(spark):
    rows = spark.createDataFrame(
        [(1, 7, 10.0, 9.0, 0.1, [0.02, 0.03, 0.04, 0.06, 0.08, 0.10, 0.12, 0.16], None),
         (2, 7, 10.0, 9.0, 0.1, None, 9.9)],
        "product_id long, warehouse_id long, price double, wac double, tm double, margin_tiers array<double>, cmin double")
    got = {r.product_id: r for r in dc.markdown_from(rows).collect()}
    step = (0.16 - 0.02) / 7
    assert got[1].action == "markdown" and got[1].new_price == round(9 / (1 - (0.1 - step)) * 4) / 4
    assert got[2].action == "hold" and got[2].new_price == 10.0


def test_goods_given_away_are_not_marked_down(spark):
    rows = spark.createDataFrame([(1, 7, 0.0, 9.0, 0.1, None, None), (2, 7, 10.0, 0.0, 0.1, [1.0] * 8, None), (3, 7, 9.0, 9.0, 0.1, [0.0, -7.0], None)],
                                 "product_id long, warehouse_id long, price double, wac double, tm double, margin_tiers array<double>, cmin double")
    got = {r.product_id: (r.action, r.new_price) for r in dc.markdown_from(rows).collect()}
    assert got == {1: ("hold", 0.0), 2: ("hold", 10.0), 3: ("hold", 9.0)}


def test_position_matrix_clamps_the_margin_change(spark):
    rows = spark.createDataFrame(
        [(1, 7, 10.0, 9.0, 0.1, "At 50th", 0.5, [9.5, 9.75, 10.0, 10.25, 15.0], None),
         (2, 7, 10.0, 9.0, 0.1, "At Min", 2.5, [9.5, 10.0, 10.25, 10.5], None),
         (3, 7, 10.0, 9.0, 0.1, "At 75th", 1.0, [9.0, 10.0], 9.9)],
        "product_id long, warehouse_id long, price double, wac double, tm double, position string, "
        "achievement double, price_tiers array<double>, cmin double")
    got = {r.product_id: r for r in dc.position_matrix_from(rows).collect()}
    # -2 steps to 9.5 is a margin change of -0.0526, clamped to -0.05 (0.5 tm).
    assert got[1].steps == -2 and got[1].new_price == round(9 / (1 - (0.1 - 0.05)) * 4) / 4
    # +2 steps to 10.5 moves the margin by +0.0429, inside [0.01, 0.05].
    assert got[2].steps == 2 and got[2].new_price == 10.5
    assert got[3].steps == -3 and got[3].new_price == 10.0 and got[3].action == "hold"


def test_guardrails_apply_in_order(spark):
    d = spark.createDataFrame(
        [(1, 7, "periodic", 8.0, 5, "On Track", None), (2, 7, "daily", 20.0, 5, "Growing", None),
         (3, 7, "hourly", 8.0, 5, "On Track", True), (4, 7, "hourly", 13.0, 5, "On Track", True)],
        "product_id long, warehouse_id long, source string, new_price double, new_cart_rule long, status string, "
        "cost_led boolean")
    lad = spark.createDataFrame([(p, 7, [9.0, 12.0]) for p in (1, 2, 3, 4)],
                                "product_id long, warehouse_id long, price_tiers array<double>")
    mins = spark.createDataFrame([(3, 7, 8.5)], "product_id long, warehouse_id long, cmin double")
    fixed = spark.createDataFrame([(4, 11.0, 30)], "product_id long, fixed_price double, fixed_cart long")
    got = {r.product_id: r for r in dc.apply_guardrails(d, lad, mins, fixed).collect()}
    assert (got[1].new_price, got[1].guards) == (9.0, ["ladder_floor"])
    assert (got[2].new_price, got[2].guards) == (20.0, [])
    assert (got[3].new_price, got[3].guards) == (8.5, ["commercial_minimum"])
    # An hourly cost-led raise above the fixed price keeps the raise (after the ceiling).
    assert (got[4].new_price, got[4].guards, got[4].new_cart_rule) == (12.0, ["ladder_ceiling"], 30)


def test_wholesale_margin_rules(spark):
    rows = spark.createDataFrame(
        [(1, 7, 1, 0.10, 9.0, 10.5, False, "B", "C"), (2, 7, 4, 0.10, 9.0, 10.0, True, "B", "C"),
         (3, 7, 2, 0.10, 9.0, 8.8, False, "B", "C")],
        "product_id long, warehouse_id long, tier int, tm double, wac double, retail_price double, "
        "low_value boolean, brand string, cat string")
    got = {r.product_id: r for r in dc.wholesale_prices_from(rows).collect()}
    assert got[1].wholesale_margin == pytest.approx(0.02)
    assert got[2].wholesale_margin == pytest.approx(min(0.1 * 0.6 * 1.3, 0.1, 0.75 * 0.1))
    assert got[3].wholesale_margin == pytest.approx(0.75 * (1 - 9 / 8.8))
    assert all(r.wholesale_price < r.retail_price or r.retail_price < r.wac for r in got.values())
    # 9 / 0.98 = 9.18, but the discount off 10.5 may take at most 70% of the
    # 1.5 margin: 10.5 - 1.05 = 9.45, rounded up to 9.5.
    assert got[1].wholesale_price == 9.5


def test_decision_jobs_keep_their_grain(spark, sf001):
    for run, key in [(dc.run_step_prices, ["product_id", "warehouse_id", "steps"]),
                     (dc.run_daily_cart_reset, ["product_id", "warehouse_id"]),
                     (dc.run_markdown_prices, ["product_id", "warehouse_id"]),
                     (dc.run_position_matrix_prices, ["product_id", "warehouse_id"]),
                     (dc.run_apply_guardrails, ["product_id", "warehouse_id", "source"]),
                     (dc.run_wholesale_cart_rules, ["product_id", "warehouse_id", "pack_id"])]:
        df = run(spark, sf001)
        n = df.count()
        assert n > 0, run.__name__
        assert df.select(*key).distinct().count() == n, run.__name__


def test_revenue_tiers_follow_the_running_share_of_each_region(spark):
    from test_supply_and_market_sources import AS_OF, day, table

    # Region A sells 29, 30, 20, 11 and 10 percent; region B one product. One order line each.
    sales = [(1, 1, 30.0), (2, 1, 29.0), (3, 1, 20.0), (4, 1, 11.0), (5, 1, 10.0), (1, 2, 5.0)]
    orders = [dict(order_id=i, retailer_id=7, warehouse_id=w, created_at=day(20), status_id=6, channel="retailer", loaded_at=day(20)) for i, (_, w, _) in enumerate(sales)]
    lines = [dict(order_id=i, product_id=p, pack_id=p, warehouse_id=w, item_count=1, buc=1, total_price=v, created_at=day(20), loaded_at=day(20)) for i, (p, w, v) in enumerate(sales)]
    places = table(spark, "warehouses", dict(warehouse_id=1, region="A"), dict(warehouse_id=2, region="B"))
    got = dc.revenue_tiers(table(spark, "order_lines", *lines), table(spark, "shop_orders", *orders), places, as_of=AS_OF).collect()
    assert {(r.region, r.product_id): r.tier for r in got} == {("A", 1): 2, ("A", 2): 2, ("A", 3): 3, ("A", 4): 4, ("A", 5): 4, ("B", 1): 4}


def test_target_margins_and_minimums_come_from_their_tables(spark):
    from test_supply_and_market_sources import AS_OF, cost, day, table

    rows = spark.createDataFrame([(p, 1, 12.0) for p in (1, 2, 3)], "product_id long, warehouse_id long, price double")
    places = table(spark, "warehouses", dict(warehouse_id=1, region="A"))
    products = table(spark, "products", dict(product_id=1, brand="B", cat="C"), dict(product_id=2, brand="other", cat="C"),
                     dict(product_id=3, brand="B", cat="none"))
    month = dict(day=day(1).date(), region="A", cat="C")
    targets = table(spark, "targets", dict(brand="B", margin=0.2, nmv=1.0, **month), dict(brand="D", margin=0.08, nmv=3.0, **month))
    settings = table(spark, "product_settings", dict(product_id=1, minimum_prices=[("A", 11.5, day(20), None), ("A", 11.0, day(10), None)]))
    costs = table(spark, "costs", cost(1), cost(2), cost(3))
    got = dc.with_minimum(dc.with_target_margin(rows, products, targets, places, as_of=AS_OF), settings, costs, as_of=AS_OF)
    assert {r.product_id: (pytest.approx(r.tm), r.cmin) for r in got.collect()} == {1: (0.2, 11.5), 2: (0.11, None), 3: (0.1, None)}


def test_markdown_stops_at_the_commercial_minimum(spark):
    rows = spark.createDataFrame([(1, 1, 12.5, 10.0, 0.2, None, None), (2, 1, 12.5, 10.0, 0.2, None, 12.0)],
                                 "product_id long, warehouse_id long, price double, wac double, tm double, margin_tiers array<double>, cmin double")
    got = {r.product_id: (r.new_price, r.action) for r in dc.markdown_from(rows).collect()}
    assert got == {1: (11.75, "markdown"), 2: (12.5, "hold")}
