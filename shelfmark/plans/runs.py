"""The scheduled runs of the pricing day, composed from the operators.

* :func:`daily_feature_snapshot` - the 08:00 wide feature table, one row per
  SKU row with stock or recent revenue, appended per day;
* :func:`daily_price_reset_from` - morning price and cart decisions from the
  snapshot and ladders, guarded, published and logged;
* :func:`periodic_actions_from` - the midday and evening run that paces sales
  against targets, moves prices and carts, switches discounts and respects
  daily action caps;
* :func:`hourly_repricing_from` - the hourly run that raises prices on cost rises
  and fast selling outside cooldowns.

:mod:`shelfmark.plans.day` runs them against stored tables. Decisions come back as rows shaped like the action log, so a run's output
can be appended to the log it reads.  Writers overwrite the partition of
their source, day and run time, so a rerun of a run replaces its own rows.
Intermediate tables that several consumers read are cut from their lineage
with a reliable checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (DEFAULT_AS_OF, DEFAULT_TARGET_MARGIN, DOH_NO_RATE, SOURCE_DAILY, SOURCE_HOURLY,
                      SOURCE_PERIODIC)
from ..functions import as_date, day_lit, div, hour_start, quarter_round, ts
from ..session import reliable_checkpoint
from ..sources import Tables
from ..operators.costs import cost_as_of
from ..operators.decisions import ABOVE_TRACK, apply_guardrails, daily_cart_reset_from, markdown_from, step_price
from ..operators.demand import abc_classes, intraday_share, order_size_percentiles, quarter_factor
from ..operators.margin import margin_tiers
from ..operators.market import effective_ladders_from, market_ladder_build
from ..operators.market_sources import set_minimums
from ..operators.performance import (demand_benchmarks_from, demand_panel, in_stock_share, performance_status_from,
                                     period_actuals, turnover_target)
from ..operators.prices import current_cart_rules, current_prices, target_margin_for
from ..operators.publish import cohort_price_list_from
from ..operators.sales import stored_fact, valid_lines
from ..operators.stock import (days_on_hand_from, latest_stock, min_selling_qty, out_of_stock_yesterday,
                               running_rate_from, zero_demand_skus)

SKU = ["product_id", "warehouse_id"]
BELOW_TRACK = ("Critical", "Struggling", "Underperforming", "No Data")
LOG_COLUMNS = ["source", "created_at", "product_id", "warehouse_id", "cohort_id", "current_price", "new_price",
               "current_cart_rule", "new_cart_rule", "status", "action", "reason", "activate_sku_discount",
               "activate_qd"]


# ---------------------------------------------------------------- snapshot


def daily_feature_snapshot(t: Tables, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The wide feature table per SKU row.

    Rows: SKU rows with stock now or revenue in 120 days (an equi-union of the
    two, never a catalog x warehouse grid).  Columns: stock, running rate and
    days on hand, zero-demand and out-of-stock flags, benchmarks, statuses
    and period totals, ABC class, smallest selling pack, current unit price,
    cost and margin, target margin, margin tiers, the effective ladder with its
    source, the cart rule, order-size layers and the commercial minimum price.
    """
    today = as_date(as_of)
    lines = stored_fact(t)
    panel = reliable_checkpoint(demand_panel(lines, t.shop_orders, t.stock_close, as_of=as_of))
    stock = latest_stock(t.stock_close, as_of=as_of).select(*SKU, "stock")
    recent = panel.filter(F.col("day") >= day_lit(today - _dt.timedelta(days=120))).groupBy(*SKU).agg(
        F.sum("nmv").alias("nmv_120d"))
    rows = stock.filter(F.col("stock") > 0).select(*SKU).unionByName(
        recent.filter(F.col("nmv_120d") > 0).select(*SKU)).distinct()
    rate = running_rate_from(panel, as_of=as_of).select(*SKU, "in_stock_rr")
    doh = days_on_hand_from(stock, rate).select(*SKU, "in_stock_rr", "doh")
    bench = demand_benchmarks_from(panel, t.products, as_of=as_of)
    status = performance_status_from(bench, period_actuals(panel, as_of), as_of=as_of)
    # Features of many steps are stored by themselves: the joins below would run all
    # their sorts and aggregates in the same task.
    zero = reliable_checkpoint(zero_demand_skus(lines, t.shop_orders, t.stock_close, t.products, as_of=as_of).select(
        *SKU, F.lit(True).alias("zero_demand")))
    oos = out_of_stock_yesterday(t.stock_close, as_of=as_of).select(*SKU, F.lit(True).alias("oos_yesterday"))
    abc = abc_classes(lines, t.shop_orders, as_of=as_of).select(*SKU, F.col("class").alias("abc_class"))
    msq = reliable_checkpoint(min_selling_qty(lines, t.shop_orders, t.stock_close, as_of=as_of).select(
        *SKU, "min_buc", "below_min_stock"))
    wh = F.broadcast(t.warehouses.select("warehouse_id", "cohort_id", "region"))
    prices = current_prices(t.price_lists, t.packs).select("cohort_id", "product_id", F.col("unit_price").alias("price"))
    carts = current_cart_rules(t.price_lists, t.packs).select("cohort_id", "product_id", "cart_rule")
    pct = order_size_percentiles(lines, t.shop_orders, as_of=as_of).select(
        "cohort_id", "product_id", "p50", "p95", "layer_1", "layer_2", "layer_3")
    wac = cost_as_of(t.costs, as_of=as_of).select("product_id", F.col("wac_p").alias("wac"),
                                                  F.col("wac1").alias("wac1"))
    tiers = margin_tiers(lines, t.shop_orders, t.costs, t.warehouses, as_of=as_of)
    market = market_ladder_build(t.scraped_listings, t.costs, t.products, t.packs, t.targets, t.warehouses, as_of=as_of)
    ladders = effective_ladders_from(market, tiers, t.costs, t.warehouses, as_of=as_of)
    prod = t.products.select("product_id", "brand", "cat", "is_active")
    brand_tm, cat_tm = target_margin_for(t.targets, as_of=as_of)
    s = (rows.join(wh, "warehouse_id").join(prod, "product_id", "left").join(stock, SKU, "left")
         .join(doh, SKU, "left").join(recent, SKU, "left")
         .join(bench.select(*SKU, "bench_units", "bench_retailers", "sd_units", "bench_source"), SKU, "left")
         .join(status.select(*SKU, "status", "yesterday_status", "retailers_status", "units_blend", "is_high",
                             "is_star"), SKU, "left"))
    # Stored in groups: one plan with all joins holds a sort for each of them in one task.
    s = (reliable_checkpoint(s)
         .join(zero, SKU, "left").join(oos, SKU, "left").join(abc, SKU, "left").join(msq, SKU, "left")
         .join(prices, ["cohort_id", "product_id"], "left").join(carts, ["cohort_id", "product_id"], "left")
         .join(pct, ["cohort_id", "product_id"], "left").join(wac, "product_id", "left"))
    s = (reliable_checkpoint(s)
         .join(tiers.select(*SKU, "margin_tiers", "tier_source"), SKU, "left")
         .join(ladders.select(*SKU, "price_tiers", "ladder_source"), SKU, "left")
         .join(brand_tm, ["region", "brand", "cat"], "left").join(cat_tm, ["region", "cat"], "left")
         .join(set_minimums(t.product_settings, t.costs, as_of=as_of), ["product_id", "region"], "left"))
    tm = F.coalesce(F.col("tm"), F.col("cat_tm"), F.lit(DEFAULT_TARGET_MARGIN))
    return s.select(
        F.lit(today).alias("snapshot_date"), *SKU, "cohort_id", "region", "brand", "cat",
        F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce(F.col("in_stock_rr"), F.lit(0.0)).alias("in_stock_rr"),
        F.coalesce(F.col("doh"), F.lit(0.0)).alias("doh"),
        F.coalesce(F.col("nmv_120d"), F.lit(0.0)).alias("nmv_120d"),
        "bench_units", "bench_retailers", "sd_units", "bench_source",
        F.coalesce(F.col("status"), F.lit("No Data")).alias("status"),
        F.coalesce(F.col("yesterday_status"), F.lit("No Data")).alias("yesterday_status"),
        "retailers_status", "units_blend", "is_high", "is_star",
        F.coalesce(F.col("zero_demand"), F.lit(False)).alias("zero_demand"),
        F.coalesce(F.col("oos_yesterday"), F.lit(False)).alias("oos_yesterday"),
        F.coalesce(F.col("abc_class"), F.lit("C")).alias("abc_class"),
        "min_buc", F.coalesce(F.col("below_min_stock"), F.lit(False)).alias("below_min_stock"),
        "price", "wac", "wac1", F.when((F.col("wac") > 0) & (F.col("price") > 0), 1 - F.col("wac") / F.col("price"))
        .alias("margin"), tm.alias("tm"), "margin_tiers", "tier_source",
        F.coalesce(F.col("price_tiers"), F.array().cast("array<double>")).alias("price_tiers"),
        F.coalesce(F.col("ladder_source"), F.lit("none")).alias("ladder_source"),
        "cart_rule", "p50", "p95", "layer_1", "layer_2", "layer_3", F.col("minimum").alias("commercial_min"),
    )


# ---------------------------------------------------------------- daily reset


def _ladder_quantile(arr: Column, p: float) -> Column:
    """The ``p`` quantile of a sorted ladder, between two entries where it falls there."""
    at = (F.size(arr) - 1) * F.lit(p)
    low, high = F.get(arr, F.floor(at).cast("int")), F.get(arr, F.ceil(at).cast("int"))
    return low + (high - low) * (at - F.floor(at))


def daily_price_reset_from(snapshot: DataFrame, signals: DataFrame | None = None, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                           overrides: DataFrame | None = None) -> DataFrame:
    """Morning price and cart decision per SKU row, guarded.

    1. No stock: the ladder's p25, p50 or p75 for class A, B or C.
    2. Zero demand: -2 steps when yesterday was below track, hold when above,
       else -1.
    3. One day of stock or less: +1 when the blended status is on or above
       track, else hold.
    4. +1 when yesterday was above track and the blend is on or above; -1
       when both are below (No Data counts as below); else hold.

    A market uptrend (10 points or more, volatility at most 5%) turns a raise
    after an above-track yesterday into +2.  Returns rows shaped like the
    action log, ``source`` daily.
    """
    s = snapshot
    if signals is not None:
        s = s.join(signals.select("product_id", "region", "trend", "points", "volatility"), ["product_id", "region"],
                   "left")
    else:
        s = s.withColumn("trend", F.lit(None).cast("string")).withColumn("points", F.lit(None).cast("bigint")) \
            .withColumn("volatility", F.lit(None).cast("double"))
    ys, st = F.col("yesterday_status"), F.col("status")
    y_above, y_below = ys.isin(*ABOVE_TRACK), ys.isin(*BELOW_TRACK)
    on_or_above = st.isin("On Track", *ABOVE_TRACK)
    uptrend = F.coalesce(F.col("trend").isin("Uptrend", "Strong Uptrend") & (F.col("points") >= 10)
                         & (F.col("volatility") <= 0.05), F.lit(False))
    no_stock = F.col("stock") <= 0
    branch = (F.when(no_stock, "no_stock").when(F.col("zero_demand"), "zero_demand")
              .when(F.col("doh") <= 1, "low_stock").otherwise("status"))
    steps = (F.when(branch == "zero_demand", F.when(y_below, -2).when(y_above, 0).otherwise(-1))
             .when(branch == "low_stock", F.when(on_or_above, 1).otherwise(0))
             .when(branch == "status", F.when(y_above & on_or_above, F.when(uptrend, 2).otherwise(1))
                   .when(y_below & st.isin(*BELOW_TRACK), -1).otherwise(0))
             .otherwise(0))
    lad = F.col("price_tiers")
    q = F.when(F.col("abc_class") == "A", _ladder_quantile(lad, 0.25)).when(
        F.col("abc_class") == "B", _ladder_quantile(lad, 0.5)).otherwise(_ladder_quantile(lad, 0.75))
    cur = F.coalesce(F.col("price"), q)
    moved = step_price(cur, lad, steps.cast("int"), F.col("wac"), F.col("tm"), min_gap=0.25)
    new = F.when(no_stock & (F.size(lad) > 0), q).otherwise(moved)
    d = reliable_checkpoint(s.withColumn("_branch", branch).withColumn("_steps", steps).withColumn("new_price", new))
    carts = daily_cart_reset_from(
        d.select(*SKU, "cohort_id", "stock", "in_stock_rr", "doh", "status", "yesterday_status"),
        d.select("cohort_id", "product_id", "p50", "p95", "layer_1").dropDuplicates(["cohort_id", "product_id"]))
    d = d.join(carts.select(*SKU, F.col("cart_rule").alias("new_cart_rule")), SKU, "left")
    act = F.when(F.col("new_price") > cur, "increase").when(F.col("new_price") < cur, "decrease").otherwise("hold")
    out = d.select(
        F.lit(SOURCE_DAILY).alias("source"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"), *SKU, "cohort_id",
        F.col("price").alias("current_price"), "new_price", F.col("cart_rule").alias("current_cart_rule"),
        "new_cart_rule", "status", act.alias("action"),
        F.concat_ws(":", F.col("_branch"), F.col("_steps").cast("string")).alias("reason"),
        F.lit(False).alias("activate_sku_discount"), F.lit(False).alias("activate_qd"),
        "doh", "zero_demand",
    )
    ladders = snapshot.select(*SKU, "price_tiers").filter(F.size("price_tiers") > 0)
    minimums = snapshot.select(*SKU, F.col("commercial_min").alias("cmin"))
    return apply_guardrails(out, ladders=ladders, minimums=minimums, overrides=overrides).select(*LOG_COLUMNS, "guards")


def write_run(decisions: DataFrame, t: Tables, path: str, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> None:
    """Log a run's decisions and publish its cohort price list.

    The log is partitioned by source, day and run time, so every run of a day
    stays and a rerun replaces only itself; the price list goes one folder per
    cohort."""
    spark = decisions.sparkSession
    log = decisions.select(*LOG_COLUMNS).withColumn("day", F.to_date("created_at")).withColumn(
        "run_at", F.date_format("created_at", "HHmm"))
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        log.write.mode("overwrite").partitionBy("source", "day", "run_at").parquet(f"{path}/action_log")
        changed = decisions.filter(F.col("new_price").isNotNull() & ~F.col("new_price").eqNullSafe(F.col("current_price")))
        plist = cohort_price_list_from(changed, t.stock_close, t.packs, t.warehouses, as_of=as_of)
        plist.write.mode("overwrite").partitionBy("cohort_id").parquet(f"{path}/price_list")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


# ---------------------------------------------------------------- action caps


def _move_totals() -> list[Column]:
    """What the caps and cooldowns look at in the log of a SKU row and day."""
    up, down = F.col("new_price") > F.col("current_price"), F.col("new_price") < F.col("current_price")
    changed = F.col("current_price").isNotNull() & ~F.col("new_price").eqNullSafe(F.col("current_price"))
    return [
        F.count_if(F.coalesce(up, F.lit(False))).alias("raises_today"),
        F.count_if(F.coalesce(down, F.lit(False))).alias("cuts_today"),
        F.max(F.when(up & (F.col("source") == SOURCE_PERIODIC), F.col("created_at"))).alias("last_periodic_raise_at"),
        F.max(F.when((F.col("source") == SOURCE_HOURLY) & changed, F.col("created_at"))).alias("last_hourly_change_at"),
        F.max(F.col("activate_sku_discount")).alias("sku_discount_tried"),
        F.max(F.col("activate_qd")).alias("qd_tried"),
        F.max_by("new_price", F.struct("created_at", "new_price")).alias("latest_logged_price"),
    ]


def todays_moves(price_actions: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per SKU row: raises and cuts logged today before ``as_of`` (actual price
    moves, whatever their label), the latest periodic raise and hourly change,
    and whether a discount was tried today."""
    start = _dt.datetime.combine(as_date(as_of), _dt.time())
    a = price_actions.filter((F.col("created_at") >= ts(start)) & (F.col("created_at") < ts(as_of))).distinct()
    return a.groupBy(*SKU).agg(*_move_totals())


def moves_before(price_actions: DataFrame, moments: DataFrame) -> DataFrame:
    """As :func:`todays_moves`, for each of many ``moments`` (product_id,
    warehouse_id, day, now): what that day's log held before ``now``."""
    a = price_actions.distinct().withColumn("day", F.to_date("created_at"))
    found = moments.select(*SKU, "day", "now").distinct().join(a, [*SKU, "day"]).filter(F.col("created_at") < F.col("now"))
    return found.groupBy(*SKU, "now").agg(*_move_totals())


# ---------------------------------------------------------------- periodic run


def pace_inputs(t: Tables, as_of: _dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """UTH units and buyers, typical pre-hour share, in-stock share,
    quarter factor and the units that would clear slow stock in time."""
    today = as_date(as_of)
    lines = stored_fact(t)
    f = valid_lines(lines, t.shop_orders, as_of=hour_start(as_of), lookback_days=0).filter(
        F.col("day") == day_lit(today))
    uth = f.groupBy(*SKU).agg(F.sum("units").alias("uth_units"), F.countDistinct("retailer_id").alias("uth_retailers"),
                              div(F.sum(F.when((F.col("sku_discount") + F.col("qty_discount")) > 0, F.col("nmv"))),
                                  F.sum("nmv")).alias("discount_share"))
    share = intraday_share(lines, t.shop_orders, t.products, as_of=as_of).select(
        "warehouse_id", "cat", F.col("uth_unit_share").alias("typical_share"))
    iss = reliable_checkpoint(in_stock_share(lines, t.shop_orders, t.stock_close, t.products, as_of=as_of).select(
        *SKU, "in_stock_share"))
    qf = quarter_factor(lines, t.shop_orders, t.products, as_of=as_of).select("cat", "factor")
    clear = reliable_checkpoint(
        turnover_target(t.stock_close, lines, t.shop_orders, t.costs, as_of=as_of).select(*SKU, "target_units"))
    return uth, share, iss, qf, clear


def periodic_actions_from(snapshot: DataFrame, uth: DataFrame, share: DataFrame, iss: DataFrame, qf: DataFrame,
                          clear: DataFrame, moves: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, max_raises: int = 3,
                          max_cuts: int = 3, slow_doh: float = 30.0, min_value: float = 200.0,
                          overrides: DataFrame | None = None) -> DataFrame:
    """Midday and evening decisions within daily caps.

    Pace: with ``s = min(typical pre-hour share, in-stock share)`` the unit
    target is ``max(p80 * quarter * s, 4)`` and the buyer target
    ``max(p80 buyers * s, 2)``, where slow stock asks for its turnover target
    instead of p80 if that is more; ratios above 1.1 grow, under 0.9 drop.
    Branches, first match wins: unsellable stock is skipped; zero demand with
    stock, or slow stock (DOH > 30, value > 200, stocked yesterday), switches
    both discounts on, raises the cart to ``layer_3`` and marks down once a
    discount was already tried while units lag; DOH <= 1 caps the cart and
    raises when growing; on track holds; only buyers growing raises above
    1.2; units growing removes discounts and raises above 1.2 unless
    discounts made half the revenue; dropping switches on the discount that
    fits, and cuts one step once one was tried.  Moves beyond today's caps
    become holds.
    """
    s = (snapshot.join(uth, SKU, "left").join(share, ["warehouse_id", "cat"], "left").join(iss, SKU, "left")
         .join(qf, "cat", "left").join(clear, SKU, "left").join(moves, SKU, "left"))
    sh = F.least(F.coalesce("typical_share", F.lit(1.0)), F.coalesce("in_stock_share", F.lit(1.0)))
    tu = F.greatest(F.greatest(F.col("bench_units") * F.coalesce("factor", F.lit(1.0)), F.col("target_units")) * sh, F.lit(4.0))
    tr = F.greatest(F.col("bench_retailers") * sh, F.lit(2.0))
    ur = F.coalesce(F.col("uth_units"), F.lit(0)) / tu
    rr = F.coalesce(F.col("uth_retailers"), F.lit(0)) / tr
    s = s.withColumn("unit_ratio", ur).withColumn("retailer_ratio", rr)
    ug, ud = F.col("unit_ratio") > 1.1, F.col("unit_ratio") < 0.9
    rg, rd = F.col("retailer_ratio") > 1.1, F.col("retailer_ratio") < 0.9
    tried = F.coalesce(F.col("sku_discount_tried"), F.lit(False)) | F.coalesce(F.col("qd_tried"), F.lit(False))
    value = F.col("stock") * F.coalesce(F.col("wac"), F.lit(0.0))
    slow = (F.col("doh") > slow_doh) & (F.col("doh") < DOH_NO_RATE) & (value > min_value) & ~F.col("oos_yesterday")
    branch = (F.when(F.col("below_min_stock") | (F.col("stock") <= 0), "unsellable")
              .when(F.col("zero_demand") & (F.col("stock") > 0), "zero_demand")
              .when(slow, "slow_stock")
              .when((F.col("doh") <= 1) & (F.coalesce(F.col("uth_units"), F.lit(0)) > 0), "low_stock")
              .when(~ug & ~ud & ~rg & ~rd, "on_track")
              .when(rg & ~ug, "buyers_growing")
              .when(ug, "units_growing")
              .when(ud | rd, "dropping").otherwise("on_track"))
    s = s.withColumn("branch", branch)
    b = F.col("branch")
    steps = (F.when(b == "low_stock", F.when(ug, 1).otherwise(0))
             .when(b == "buyers_growing", F.when(F.col("retailer_ratio") > 1.2, 1).otherwise(0))
             .when(b == "units_growing", F.when((F.col("unit_ratio") > 1.2)
                                                & (F.coalesce(F.col("discount_share"), F.lit(0.0)) < 0.5), 1).otherwise(0))
             .when(b == "dropping", F.when(tried & (~ud | (F.col("unit_ratio") < 0.8)), -1).otherwise(0))
             .otherwise(0))
    capped = (F.when((steps > 0) & (F.coalesce(F.col("raises_today"), F.lit(0)) >= max_raises), 0)
              .when((steps < 0) & (F.coalesce(F.col("cuts_today"), F.lit(0)) >= max_cuts), 0).otherwise(steps))
    # Stored: the markdowns below read these rows a second time.
    s = reliable_checkpoint(s.withColumn("steps", capped))
    moved = step_price(F.col("price"), F.col("price_tiers"), F.col("steps"), F.col("wac"), F.col("tm"),
                       min_gap=0.5, cap_cuts=True)
    md = markdown_from(s.select(*SKU, "price", "wac", "tm", "margin_tiers", F.col("commercial_min").alias("cmin")))
    s = s.join(md.select(*SKU, F.col("new_price").alias("_md_price"), F.col("action").alias("_md_act")), SKU, "left")
    markdown = b.isin("zero_demand", "slow_stock") & tried & ud & (F.coalesce(F.col("cuts_today"), F.lit(0)) < max_cuts)
    new_price = F.when(markdown & (F.col("_md_act") == "markdown"), F.col("_md_price")).otherwise(moved)
    layer3 = F.coalesce(F.col("layer_3"), F.lit(150.0))
    cart = (F.when(b == "zero_demand", F.greatest(layer3, F.lit(100.0)))
            .when(b == "slow_stock", layer3)
            .when(b == "low_stock", F.least(F.coalesce(F.col("cart_rule").cast("double"), F.col("p50")), F.col("p50")))
            .when(b == "units_growing", F.when(F.col("unit_ratio") / F.greatest(F.col("retailer_ratio"), F.lit(0.01)) > 1.3,
                                                F.coalesce(F.col("layer_1"), F.col("cart_rule").cast("double"))))
            .when(b == "dropping", F.least(F.col("cart_rule") * 1.25, F.lit(300.0)))
            .otherwise(F.col("cart_rule").cast("double")))
    new_cart = F.coalesce(F.bround(cart, 0).cast("bigint"), F.col("cart_rule"))
    sku_on = b.isin("zero_demand", "slow_stock") | ((b == "dropping") & rd)
    qd_on = b.isin("zero_demand", "slow_stock") | ((b == "dropping") & ud & ~rd)
    act = (F.when(markdown & (F.col("_md_act") == "markdown"), "markdown")
           .when(new_price > F.col("price"), "increase").when(new_price < F.col("price"), "decrease").otherwise("hold"))
    out = s.filter(F.col("price").isNotNull()).select(
        F.lit(SOURCE_PERIODIC).alias("source"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"), *SKU,
        "cohort_id", F.col("price").alias("current_price"), new_price.alias("new_price"),
        F.col("cart_rule").alias("current_cart_rule"), new_cart.alias("new_cart_rule"),
        F.when(ug | rg, "Growing").when(ud | rd, "Dropping").otherwise("On Track").alias("status"),
        act.alias("action"), F.concat_ws(":", b, F.col("steps").cast("string")).alias("reason"),
        sku_on.alias("activate_sku_discount"), qd_on.alias("activate_qd"), "doh", "zero_demand",
        "unit_ratio", "retailer_ratio")
    ladders = snapshot.select(*SKU, "price_tiers").filter(F.size("price_tiers") > 0)
    minimums = snapshot.select(*SKU, F.col("commercial_min").alias("cmin"))
    return apply_guardrails(out, ladders=ladders, minimums=minimums, overrides=overrides).select(*LOG_COLUMNS, "unit_ratio", "retailer_ratio", "guards")


# ---------------------------------------------------------------- hourly run


def hourly_repricing_from(snapshot: DataFrame, uth: DataFrame, last_hour: DataFrame, share: DataFrame,
                          cost_now: DataFrame, cost_morning: DataFrame, moves: DataFrame, *,
                          as_of: _dt.datetime = DEFAULT_AS_OF, overrides: DataFrame | None = None) -> DataFrame:
    """Hourly decisions for every row of the snapshot; see :func:`decide_hourly`."""
    s = (snapshot.join(uth, SKU, "left").join(last_hour, SKU, "left").join(share, ["warehouse_id", "cat"], "left")
         .join(cost_now.select("product_id", F.col("wac_p").alias("wac_now")), "product_id", "left")
         .join(cost_morning.select("product_id", F.col("wac_p").alias("wac_morning")), "product_id", "left")
         .join(moves, SKU, "left")).withColumn("now", ts(as_of))
    return decide_hourly(s, snapshot, overrides=overrides)


def decide_hourly(s: DataFrame, snapshot: DataFrame, *, cost_rise: float = 0.005, max_raises: int = 3,
                  slow_doh: float = 30.0, overrides: DataFrame | None = None) -> DataFrame:
    """Hourly raises for rows of ``snapshot`` with their live features at ``now``;
    a SKU row may come with several hours.

    Triggers: the cost rose more than 0.5% since the morning (the price is
    lifted to at least the lowest margin tier over the new cost); UTH and
    last-hour units both growing (ratio above 1.1) outside cooldowns (no
    hourly change in the last hour, no periodic raise in the last two) and
    not slow stock.  Growth moves halfway to the first ladder price above
    ``1.005 * price``, its margin step clamped to
    ``[max(0.01 tm, 0.0025), min(0.6 tm, 0.03)]``.  At most ``max_raises``
    raises a day.
    """
    bench = F.greatest(F.col("bench_units"), F.lit(1.0))
    uth_target = F.greatest(bench * F.coalesce(F.col("uth_unit_share"), F.lit(0.0)), F.lit(2.0))
    lh_target = F.greatest(bench * F.coalesce(F.col("last_hour_unit_share"), F.lit(0.0)), F.lit(1.0))
    ur = F.coalesce(F.col("uth_units"), F.lit(0)) / uth_target
    lr = F.coalesce(F.col("last_hour_units"), F.lit(0)) / lh_target
    rose = F.coalesce(F.col("wac_now") > F.col("wac_morning") * (1 + cost_rise), F.lit(False))
    cool = (F.coalesce(F.col("last_hourly_change_at") >= F.col("now") - F.expr("INTERVAL 1 HOUR"), F.lit(False))
            | F.coalesce(F.col("last_periodic_raise_at") >= F.col("now") - F.expr("INTERVAL 2 HOURS"), F.lit(False)))
    growing = (ur > 1.1) & (lr > 1.1) & ~cool & ~((F.col("doh") > slow_doh) & (F.col("doh") < DOH_NO_RATE))
    capped = F.coalesce(F.col("raises_today"), F.lit(0)) >= max_raises
    p, w, tm = F.col("price"), F.coalesce(F.col("wac_now"), F.col("wac")), F.col("tm")
    tier1 = F.coalesce(F.try_element_at("margin_tiers", F.lit(1)), tm)
    raised = lambda price: F.greatest(p, quarter_round(price))   # rounding never makes a raise a cut
    cost_price = raised(div(w, 1 - F.greatest(tier1, F.lit(0.0))))
    nxt = F.array_min(F.filter("price_tiers", lambda x: x > p * 1.005))
    m0 = 1 - div(w, p)
    half = (1 - div(w, nxt) - m0) / 2
    step = F.least(F.greatest(F.coalesce(half, F.lit(0.0)), F.greatest(0.01 * tm, F.lit(0.0025))),
                   F.least(0.6 * tm, F.lit(0.03)))
    growth_price = raised(div(w, 1 - (m0 + step)))
    new = (F.when(capped, p).when(rose, cost_price).when(growing, growth_price).otherwise(p))
    reason = F.when(capped, "cap").when(rose, "cost_rise").when(growing, "fast_selling").otherwise("none")
    out = s.filter(p.isNotNull() & (w > 0)).select(
        F.lit(SOURCE_HOURLY).alias("source"), F.col("now").alias("created_at"), *SKU,
        "cohort_id", p.alias("current_price"), new.alias("new_price"), F.col("cart_rule").alias("current_cart_rule"),
        F.col("cart_rule").alias("new_cart_rule"), F.when(growing, "Growing").otherwise(F.col("status")).alias("status"),
        F.when(new > p, "increase").otherwise("hold").alias("action"), reason.alias("reason"),
        F.lit(False).alias("activate_sku_discount"), F.lit(False).alias("activate_qd"), "doh", "zero_demand",
        rose.alias("cost_led"))
    ladders = snapshot.select(*SKU, "price_tiers").filter(F.size("price_tiers") > 0)
    minimums = snapshot.select(*SKU, F.col("commercial_min").alias("cmin"))
    return apply_guardrails(out, ladders=ladders, minimums=minimums, overrides=overrides).select(*LOG_COLUMNS, "guards")


def hourly_inputs(t: Tables, as_of: _dt.datetime):
    today = as_date(as_of)
    h = hour_start(as_of)
    lines = stored_fact(t)
    f = valid_lines(lines, t.shop_orders, as_of=h, lookback_days=0).filter(F.col("day") == day_lit(today))
    uth = f.groupBy(*SKU).agg(F.sum("units").alias("uth_units"))
    lh = f.filter(F.col("created_at") >= ts(h - _dt.timedelta(hours=1))).groupBy(*SKU).agg(
        F.sum("units").alias("last_hour_units"))
    share = intraday_share(lines, t.shop_orders, t.products, as_of=as_of).select(
        "warehouse_id", "cat", "uth_unit_share", "last_hour_unit_share")
    morning = _dt.datetime.combine(today, _dt.time())
    return uth, lh, share, cost_as_of(t.costs, as_of=as_of), cost_as_of(t.costs, as_of=morning)


# ---------------------------------------------------------------- entry points


def run_daily_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return daily_feature_snapshot(Tables(spark, root))
