"""Price and cart decisions.

Every decision is a column expression over one SKU row: a ladder (sorted
array of allowed prices), the current price, the cost and the statuses of
the row.  Moving along a ladder is an array fold (``aggregate`` over a
``sequence``), so no decision explodes ladders into rows or leaves the JVM.

Rules are ordered and the first match wins; each job returns the new value,
an action code and a reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, DEFAULT_TARGET_MARGIN, SOURCE_DAILY, SOURCE_HOURLY, SOURCE_PERIODIC
from ..functions import as_date, day_lit, div, quarter_round, running_total, ts
from ..session import reliable_checkpoint
from ..sources import Tables
from .costs import cost_as_of
from .demand import order_size_percentiles, value_to_weight
from .margin import margin_tiers
from .market import effective_ladders, position_of, competitor_price_bands
from .market_sources import set_minimums
from .prices import target_margin_for
from .performance import days_on_hand_now, demand_panel, demand_benchmarks_from, performance_status_from, period_actuals
from .sales import valid_lines
from .stock import zero_demand_skus

SKU = ["product_id", "warehouse_id"]

# Minimum gap between successive ladder steps per policy.
MIN_GAP = {SOURCE_DAILY: 0.25, SOURCE_PERIODIC: 0.5, "matrix": 0.0}
ABOVE_TRACK = ("Over Achiever", "Star Performer")


# ---------------------------------------------------------------- ladder steps


def _margin(wac: Column, p: Column) -> Column:
    return 1 - div(wac, p)


def mean_margin_step(ladder: Column, wac: Column) -> Column:
    """Mean margin gap between adjacent ladder prices; NULL below two prices."""
    n = F.size(ladder)
    return F.when((n >= 2) & (wac > 0), (_margin(wac, F.array_max(ladder)) - _margin(wac, F.array_min(ladder))) / (n - 1))


def step_price(price: Column, ladder: Column, n: Column, wac: Column, tm: Column, *,
               min_gap: float = 0.25, cap_cuts: bool = False) -> Column:
    """Move ``price`` ``n`` steps along a sorted ladder.

    Each step goes to the nearest ladder price more than ``min_gap`` away.
    Beyond the top a raise adds one mean margin step of the ladder, else
    ``0.2 * tm``, else 1%.  A cut from above the ladder lands on its top
    tier; below the bottom a cut stops.  With ``cap_cuts`` (periodic runs)
    a cut inside the ladder is limited to ``max(0.3 * tm, 1%)`` of price.
    The result is rounded to the 0.25 grid; ``n = 0`` keeps the price.
    """
    gap = F.lit(float(min_gap))
    step_m = F.coalesce(mean_margin_step(ladder, wac), F.lit(0.2) * tm)

    def beyond(acc: Column) -> Column:
        m = _margin(wac, acc) + step_m
        return F.when((wac > 0) & step_m.isNotNull() & (m < 0.99), wac / (1 - m)).otherwise(acc * 1.01)

    up = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))), price,
        lambda acc, _: F.coalesce(F.array_min(F.filter(ladder, lambda p: p > acc + gap)), beyond(acc)),
    )
    top = F.array_max(ladder)
    down = F.aggregate(
        F.sequence(F.lit(1), F.greatest(-n, F.lit(1))), price,
        lambda acc, _: F.when(acc > top, top).otherwise(
            F.coalesce(F.array_max(F.filter(ladder, lambda p: p < acc - gap)), acc)),
    )
    if cap_cuts:
        floor = price * (1 - F.greatest(F.lit(0.3) * F.coalesce(tm, F.lit(DEFAULT_TARGET_MARGIN)), F.lit(0.01)))
        down = F.when(price <= top, F.greatest(down, floor)).otherwise(down)
    moved = F.when(n > 0, up).when(n < 0, down).otherwise(price)
    return F.when((n == 0) | (F.size(ladder) == 0), price).otherwise(quarter_round(moved))


def realised_prices(order_lines, shop_orders, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                    days: int = 7) -> DataFrame:
    """Per SKU row the realised unit price of the last ``days`` days (revenue
    over units), the cost now and the margin at that price."""
    today = as_date(as_of)
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(F.col("day") < day_lit(today))
    p = f.groupBy(*SKU).agg(F.sum("nmv").alias("nmv"), F.sum("units").alias("units")).filter(F.col("units") > 0)
    wac = cost_as_of(costs, as_of=as_of).select("product_id", F.col("wac_p").alias("wac"))
    p = p.join(wac, "product_id", "left")
    price = F.col("nmv") / F.col("units")
    return p.select(*SKU, price.alias("price"), "units", "nmv", "wac",
                    F.when(F.col("wac") > 0, _margin(F.col("wac"), price)).alias("margin"))


def with_target_margin(rows: DataFrame, products, targets, warehouses, *, as_of: _dt.datetime) -> DataFrame:
    """SKU rows with their ``region`` and target margin ``tm``: the brand's in its
    category and region, else the category's, else the default."""
    brand_tm, cat_tm = target_margin_for(targets, as_of=as_of)
    names = products.select("product_id", "brand", "cat").dropDuplicates(["product_id"])
    j = (rows.join(F.broadcast(warehouses.select("warehouse_id", "region")), "warehouse_id").join(names, "product_id", "left")
         .join(brand_tm, ["region", "brand", "cat"], "left").join(cat_tm, ["region", "cat"], "left"))
    return j.select(*rows.columns, "region", F.coalesce("tm", "cat_tm", F.lit(DEFAULT_TARGET_MARGIN)).alias("tm"))


def step_prices(scraped_listings, costs, order_lines, shop_orders, products, packs, targets, warehouses, *,
                as_of: _dt.datetime = DEFAULT_AS_OF, steps: tuple[int, ...] = (-2, -1, 1, 2),
                policy: str = SOURCE_DAILY) -> DataFrame:
    """Every SKU row's price moved each of ``steps`` ladder steps under a
    policy's minimum gap (the what-if table behind the decision jobs)."""
    lad = effective_ladders(scraped_listings, costs, products, packs, targets, warehouses, order_lines, shop_orders,
                            as_of=as_of).filter(F.size("price_tiers") > 0)
    cur = with_target_margin(realised_prices(order_lines, shop_orders, costs, as_of=as_of), products, targets, warehouses,
                             as_of=as_of)
    j = cur.join(lad, SKU).withColumn("steps", F.explode(F.array(*[F.lit(s) for s in steps])))
    new = step_price(F.col("price"), F.col("price_tiers"), F.col("steps"), F.col("wac"), F.col("tm"),
                     min_gap=MIN_GAP.get(policy, 0.25), cap_cuts=policy == SOURCE_PERIODIC)
    return j.select(*SKU, "steps", "price", "wac", "ladder_source", new.alias("new_price"))


# ---------------------------------------------------------------- morning cart rule


def daily_cart_reset_from(rows: DataFrame, pct: DataFrame, *, lo: int = 10, hi: int = 500,
                          default: int = 10) -> DataFrame:
    """Morning cart rule: p95 without stock or demand, p50 at one day of
    stock or less, p95 when both statuses are above track, else ``layer_1``;
    clamped to ``[lo, hi]``, ``default`` without percentiles.

    ``rows``: SKU rows with ``cohort_id``, ``stock``, ``in_stock_rr``, ``doh``,
    ``status`` and ``yesterday_status``; ``pct``: order-size percentiles per
    cohort and product.
    """
    j = rows.join(pct, ["cohort_id", "product_id"], "left")
    no_demand = (F.coalesce(F.col("stock"), F.lit(0)) <= 0) | (F.coalesce(F.col("in_stock_rr"), F.lit(0.0)) <= 0)
    above = F.col("status").isin(*ABOVE_TRACK) & F.col("yesterday_status").isin(*ABOVE_TRACK)
    branch = (F.when(no_demand, "no_stock_or_demand").when(F.col("doh") <= 1, "low_stock")
              .when(F.coalesce(above, F.lit(False)), "above_track").otherwise("normal"))
    raw = (F.when(branch == "no_stock_or_demand", F.col("p95")).when(branch == "low_stock", F.col("p50"))
           .when(branch == "above_track", F.col("p95")).otherwise(F.col("layer_1")))
    rule = F.when(raw.isNull(), F.lit(default)).otherwise(
        F.least(F.greatest(F.bround(raw, 0), F.lit(float(lo))), F.lit(float(hi))))
    return j.select(*SKU, "cohort_id", branch.alias("reason"), raw.alias("raw_rule"),
                    rule.cast("bigint").alias("cart_rule"))


def daily_cart_reset(order_lines, shop_orders, stock_close, products, warehouses, *,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of)
    status = performance_status_from(demand_benchmarks_from(panel, products, as_of=as_of), period_actuals(panel, as_of),
                                     as_of=as_of).select(*SKU, "status", "yesterday_status")
    doh = days_on_hand_now(order_lines, shop_orders, stock_close, as_of=as_of)
    rows = doh.join(status, SKU, "left").join(F.broadcast(warehouses.select("warehouse_id", "cohort_id")), "warehouse_id")
    pct = order_size_percentiles(order_lines, shop_orders, as_of=as_of)
    return daily_cart_reset_from(rows, pct)


# ---------------------------------------------------------------- markdown


def markdown_from(rows: DataFrame, *, share_of_tm: float = 0.25, cost_floor: float = 0.9) -> DataFrame:
    """Lower the margin of slow rows by the mean margin-tier step.

    ``rows`` carries ``price``, ``wac``, ``tm``, optional ``margin_tiers`` and
    ``cmin``.  The step is the mean gap of the eight tiers, else
    ``share_of_tm * tm``; no change when the new price would fall below
    ``max(cost_floor * wac, cmin)``, or for goods that were given away (price 0).
    """
    tiers = F.col("margin_tiers")
    n = F.size(tiers)
    tier_step = F.when(n >= 2, (F.array_max(tiers) - F.array_min(tiers)) / (n - 1))
    step = F.coalesce(tier_step, F.lit(share_of_tm) * F.col("tm"))
    m_new = _margin(F.col("wac"), F.col("price")) - step
    new = quarter_round(div(F.col("wac"), 1 - m_new))
    floor = F.greatest(F.lit(cost_floor) * F.col("wac"), F.coalesce(F.col("cmin"), F.lit(0.0)))
    ok = (F.col("wac") > 0) & (new >= floor) & (new < F.col("price"))
    return rows.select(
        *SKU, "price", "wac", step.alias("margin_step"),
        F.when(ok, new).otherwise(F.col("price")).alias("new_price"),
        F.when(ok, "markdown").otherwise("hold").alias("action"),
        F.when(ok, "slow stock: margin lowered one tier step").otherwise("markdown below cost or minimum floor")
        .alias("reason"),
    )


def with_minimum(rows: DataFrame, product_settings, costs, *, as_of: _dt.datetime) -> DataFrame:
    """``rows`` with the commercial minimum of their product and region, ``cmin``."""
    least = set_minimums(product_settings, costs, as_of=as_of).withColumnRenamed("minimum", "cmin")
    return rows.join(least, ["product_id", "region"], "left")


def markdown_prices(order_lines, shop_orders, costs, stock_close, products, warehouses, targets, product_settings, *,
                    as_of: _dt.datetime = DEFAULT_AS_OF, slow_doh: float = 30.0) -> DataFrame:
    """Slow SKU rows (zero demand, or more than ``slow_doh`` days of stock)
    get one markdown step, but not below their commercial minimum."""
    doh = days_on_hand_now(order_lines, shop_orders, stock_close, as_of=as_of)
    zero = zero_demand_skus(order_lines, shop_orders, stock_close, products, as_of=as_of).select(*SKU)
    slow = doh.filter((F.col("doh") > slow_doh) & (F.col("doh") < 999)).select(*SKU).unionByName(zero).distinct()
    cur = realised_prices(order_lines, shop_orders, costs, as_of=as_of, days=30)
    tiers = margin_tiers(order_lines, shop_orders, costs, warehouses, as_of=as_of).select(*SKU, "margin_tiers")
    rows = with_target_margin(slow.join(cur, SKU).join(tiers, SKU, "left"), products, targets, warehouses, as_of=as_of)
    return markdown_from(with_minimum(rows, product_settings, costs, as_of=as_of))


# ---------------------------------------------------------------- position matrix

# Ladder steps per market position for achievement below 0.9, below 2 and 2 or more.
POSITION_STEPS = {
    "Below Min": (0, 0, 2),
    "At Min": (0, 0, 2),
    "At 25th": (-1, -1, 1),
    "At 50th": (-2, -1, 1),
    "At 75th": (-3, -3, 0),
    "At Max": (-3, -2, 0),
    "Above Market": (-3, -2, 0),
}
NO_MARKET_STEPS_UNDER_TARGET = (-2, -2, 2)
NO_MARKET_STEPS = (-2, -1, 0)


def position_matrix_from(rows: DataFrame, *, clamp: tuple[float, float] = (0.1, 0.5),
                         cost_floor: float = 0.9) -> DataFrame:
    """Ladder steps chosen by market position and achievement band.

    ``rows``: ``price``, ``wac``, ``tm``, ``position``, ``achievement``,
    ``price_tiers`` and optional ``cmin``.  The margin change of a move is
    clamped to ``clamp * tm`` in size; prices stay above ``cost_floor * wac``
    and ``cmin``.
    """
    table = F.create_map(*[x for k, v in POSITION_STEPS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    band = F.when(F.col("achievement") < 0.9, 1).when(F.col("achievement") < 2, 2).otherwise(3)
    under = _margin(F.col("wac"), F.col("price")) < F.col("tm")
    nm = F.when(under, F.array(*map(F.lit, NO_MARKET_STEPS_UNDER_TARGET))).otherwise(F.array(*map(F.lit, NO_MARKET_STEPS)))
    steps_arr = F.coalesce(F.element_at(table, F.col("position")), nm)
    steps = F.when(F.col("achievement").isNull(), F.lit(0)).otherwise(F.element_at(steps_arr, band))
    r = rows.withColumn("steps", steps)
    moved = step_price(F.col("price"), F.col("price_tiers"), F.col("steps"), F.col("wac"), F.col("tm"), min_gap=0.0)
    m0, m1 = _margin(F.col("wac"), F.col("price")), _margin(F.col("wac"), moved)
    d = m1 - m0
    lo, hi = F.lit(clamp[0]) * F.col("tm"), F.lit(clamp[1]) * F.col("tm")
    dc = F.signum(d) * F.least(F.greatest(F.abs(d), lo), hi)
    clamped = F.when((F.col("steps") == 0) | (F.col("wac") <= 0) | d.isNull(), F.col("price")).otherwise(
        quarter_round(div(F.col("wac"), 1 - (m0 + dc))))
    floor = F.greatest(F.lit(cost_floor) * F.col("wac"), F.coalesce(F.col("cmin"), F.lit(0.0)))
    new = F.when((F.col("steps") < 0) & (clamped < floor), F.greatest(F.col("price"), quarter_round(floor))) \
        .otherwise(clamped)
    act = F.when(new > F.col("price"), "increase").when(new < F.col("price"), "decrease").otherwise("hold")
    return r.select(*SKU, "position", "achievement", "steps", "price", "wac", new.alias("new_price"),
                    act.alias("action"))


def position_matrix_prices(scraped_listings, costs, order_lines, shop_orders, products, packs, targets, warehouses,
                           product_settings, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Position-matrix prices; achievement is the last 7 days' units over the
    weekly mean of the 28 days before."""
    today = as_date(as_of)
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=35).filter(F.col("day") < day_lit(today))
    recent = F.col("day") >= day_lit(today - _dt.timedelta(days=7))
    ach = f.groupBy(*SKU).agg(
        div(F.sum(F.when(recent, F.col("units"))).cast("double"),
            F.sum(F.when(~recent, F.col("units"))) / 4.0).alias("achievement"))
    cur = realised_prices(order_lines, shop_orders, costs, as_of=as_of)
    cur = with_target_margin(cur, products, targets, warehouses, as_of=as_of)
    bands = competitor_price_bands(scraped_listings, costs, as_of=as_of)
    lad = effective_ladders(scraped_listings, costs, products, packs, targets, warehouses, order_lines, shop_orders,
                            as_of=as_of).select(*SKU, "price_tiers")
    rows = cur.join(bands, ["product_id", "region"], "left").join(ach, SKU, "left") \
        .join(lad, SKU, "left")
    rows = with_minimum(rows, product_settings, costs, as_of=as_of)
    rows = rows.withColumn("position", position_of(F.col("price"))).withColumn(
        "price_tiers", F.coalesce(F.col("price_tiers"), F.array().cast("array<double>")))
    return position_matrix_from(rows)


# ---------------------------------------------------------------- margin defence


def margin_defence(costs, order_lines, shop_orders, warehouses, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   min_rise: float = 0.005, exempt: DataFrame | None = None) -> DataFrame:
    """Raise SKU rows whose margin at today's cost fell under half their
    minimum margin (the lowest margin tier) to the optimal-margin price, when
    that is at least ``min_rise`` higher and the product is not exempt."""
    cur = realised_prices(order_lines, shop_orders, costs, as_of=as_of)
    tiers = margin_tiers(order_lines, shop_orders, costs, warehouses, as_of=as_of).select(
        *SKU, F.col("margin_tiers")[0].alias("min_margin"), "optimal_margin")
    j = cur.join(tiers, SKU)
    if exempt is not None:
        j = j.join(exempt.select("product_id"), "product_id", "left_anti")
    target = quarter_round(div(F.col("wac"), 1 - F.col("optimal_margin")))
    hit = (F.col("wac") > 0) & (F.col("min_margin") > 0) & (F.col("margin") < 0.5 * F.col("min_margin")) & (
        F.col("optimal_margin") < 0.99) & (target >= F.col("price") * (1 + min_rise))
    return j.filter(hit).select(*SKU, "price", "wac", "margin", "min_margin", "optimal_margin",
                                target.alias("new_price"), F.lit("increase").alias("action"))


# ---------------------------------------------------------------- guardrails


def apply_guardrails(decisions: DataFrame, ladders: DataFrame | None = None, minimums: DataFrame | None = None,
                     overrides: DataFrame | None = None) -> DataFrame:
    """Apply, in order, the ladder floor, the ladder ceiling, the commercial
    minimum and fixed overrides to proposed decisions.

    ``decisions``: ``product_id, warehouse_id, source, new_price, new_cart_rule,
    status`` plus optional ``doh``/``zero_demand``/``cost_led``.  The floor
    applies to periodic runs except for zero-demand or slow (DOH >= 30) rows;
    the ceiling to raises unless the row is growing; the minimum to periodic and
    hourly runs; a fixed price always, except that an hourly cost-led raise
    beats it.  Each step records itself in ``guards``.
    """
    d = decisions
    for c, t in (("doh", "double"), ("zero_demand", "boolean"), ("cost_led", "boolean")):
        if c not in d.columns:
            d = d.withColumn(c, F.lit(None).cast(t))
    if ladders is not None:
        d = d.join(ladders.select(*SKU, F.array_min("price_tiers").alias("_floor"),
                                  F.array_max("price_tiers").alias("_ceil")), SKU, "left")
    else:
        d = d.withColumn("_floor", F.lit(None).cast("double")).withColumn("_ceil", F.lit(None).cast("double"))
    if minimums is not None:
        d = d.join(minimums.select("product_id", "warehouse_id", F.col("cmin").alias("_cmin")), SKU, "left")
    else:
        d = d.withColumn("_cmin", F.lit(None).cast("double"))
    if overrides is not None:
        d = d.join(overrides.select("product_id", F.col("fixed_price").alias("_fixed"),
                                    F.col("fixed_cart").alias("_fixed_cart")), "product_id", "left")
    else:
        d = d.withColumn("_fixed", F.lit(None).cast("double")).withColumn("_fixed_cart", F.lit(None).cast("bigint"))
    src = F.col("source")
    p = F.col("new_price")
    guards = F.array().cast("array<string>")
    floor_ok = (src == SOURCE_PERIODIC) & ~F.coalesce(F.col("zero_demand"), F.lit(False)) & (
        F.coalesce(F.col("doh"), F.lit(0.0)) < 30) & (p < F.col("_floor"))
    d = d.withColumn("_g", F.when(floor_ok, F.array(F.lit("ladder_floor"))).otherwise(guards)).withColumn(
        "new_price", F.when(floor_ok, F.col("_floor")).otherwise(p))
    p = F.col("new_price")
    # The ceiling limits raises; a price held above the ladder is not cut here, nor raised.
    is_raise = (F.col("current_price").isNull() | (p > F.col("current_price"))) if "current_price" in d.columns \
        else F.lit(True)
    ceil_ok = (F.coalesce(F.col("status"), F.lit("")) != "Growing") & (p > F.col("_ceil")) & is_raise
    d = d.withColumn("_g", F.when(ceil_ok, F.array_append("_g", F.lit("ladder_ceiling"))).otherwise(F.col("_g"))) \
        .withColumn("new_price", F.when(ceil_ok, F.greatest("_ceil", "current_price") if "current_price" in d.columns else F.col("_ceil")).otherwise(p))
    p = F.col("new_price")
    cmin_ok = src.isin(SOURCE_PERIODIC, SOURCE_HOURLY) & (p < F.col("_cmin"))
    d = d.withColumn("_g", F.when(cmin_ok, F.array_append("_g", F.lit("commercial_minimum"))).otherwise(F.col("_g"))) \
        .withColumn("new_price", F.when(cmin_ok, F.col("_cmin")).otherwise(p))
    p = F.col("new_price")
    fixed_ok = F.col("_fixed").isNotNull() & ~((src == SOURCE_HOURLY) & F.coalesce(F.col("cost_led"), F.lit(False))
                                               & (p > F.col("_fixed")))
    d = d.withColumn("_g", F.when(fixed_ok, F.array_append("_g", F.lit("fixed_price"))).otherwise(F.col("_g"))) \
        .withColumn("new_price", F.when(fixed_ok, F.col("_fixed")).otherwise(p)) \
        .withColumn("new_cart_rule", F.coalesce(F.col("_fixed_cart"), F.col("new_cart_rule")))
    if "action" in d.columns and "current_price" in d.columns:
        p, cur = F.col("new_price"), F.col("current_price")
        d = d.withColumn("action", F.when(F.col("action") == "markdown", F.col("action"))
                         .when(p > cur, "increase").when(p < cur, "decrease")
                         .when(p == cur, "hold").otherwise(F.col("action")))
    keep = [c for c in decisions.columns if c not in ("new_price", "new_cart_rule")]
    return d.select(*keep, "new_price", "new_cart_rule", F.col("_g").alias("guards"))


def todays_decisions(price_actions: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest logged decision of today per SKU row and source."""
    today = as_date(as_of)
    a = price_actions.filter((F.col("created_at") >= ts(_dt.datetime.combine(today, _dt.time())))
                             & (F.col("created_at") < ts(as_of))).distinct()
    cols = ["cohort_id", "current_price", "new_price", "current_cart_rule", "new_cart_rule", "status", "action",
            "created_at"]
    return a.groupBy(*SKU, "source").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "new_price")).alias("_a")).select(
        *SKU, "source", *[F.col(f"_a.{c}").alias(c) for c in cols])


def guard_logged_decisions(price_actions, scraped_listings, costs, products, packs, targets, warehouses,
                           order_lines, shop_orders, minimums: DataFrame | None = None, *,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's logged decisions within their ladders and, where given, the
    commercial ``minimums`` (product_id, region, minimum)."""
    d = todays_decisions(price_actions, as_of=as_of)
    if minimums is not None:
        minimums = minimums.join(F.broadcast(warehouses.select("warehouse_id", "region")), "region").select(
            *SKU, F.col("minimum").alias("cmin"))
    lad = effective_ladders(scraped_listings, costs, products, packs, targets, warehouses, order_lines, shop_orders,
                            as_of=as_of).filter(F.size("price_tiers") > 0)
    return apply_guardrails(d, ladders=lad, minimums=minimums)


# ---------------------------------------------------------------- wholesale

# Wholesale share of the target margin, and its minimum, per revenue tier 1..4.
WHOLESALE_TM_SHARE = (0.2, 0.25, 0.4, 0.6)
WHOLESALE_MIN_MARGIN = (0.0125, 0.015, 0.0175, 0.0175)
WHOLESALE_LOW_VALUE_BOOST = 1.3


def wholesale_prices_from(rows: DataFrame, *, exceptions: DataFrame | None = None) -> DataFrame:
    """Wholesale margin and price per SKU row.

    ``rows``: ``tier`` (1..4), ``tm``, ``wac``, ``retail_price``,
    ``low_value`` (value per kg below the region's).  Margin =
    ``tm * share(tier)`` (x 1.3 for low-value rows), at least the tier
    minimum, at most ``tm`` and 0.75 of the retail margin, never under -5%.
    Brand or category exceptions (``brand``/``cat``, ``margin``) replace
    it.  The price is at most 99.5% of retail, the discount at most 70% of
    the retail margin's value, and rounded **up** to the 0.25 grid (down
    where rounding up would reach the retail price).
    """
    share = F.element_at(F.array(*map(F.lit, WHOLESALE_TM_SHARE)), F.col("tier"))
    mn = F.element_at(F.array(*map(F.lit, WHOLESALE_MIN_MARGIN)), F.col("tier"))
    r = rows
    if exceptions is not None:
        ex = exceptions.select("brand", "cat", F.col("margin").alias("_ex"))
        r = r.join(ex, ["brand", "cat"], "left")
    else:
        r = r.withColumn("_ex", F.lit(None).cast("double"))
    retail_m = _margin(F.col("wac"), F.col("retail_price"))
    m = F.col("tm") * share * F.when(F.coalesce(F.col("low_value"), F.lit(False)), WHOLESALE_LOW_VALUE_BOOST) \
        .otherwise(1.0)
    m = F.greatest(m, mn)
    m = F.least(m, F.col("tm"), F.greatest(0.75 * retail_m, F.lit(-0.05)))
    m = F.greatest(F.coalesce(F.col("_ex"), m), F.lit(-0.05))
    price = F.col("wac") / (1 - m)
    price = F.least(price, 0.995 * F.col("retail_price"))
    max_disc = 0.7 * (F.col("retail_price") - F.col("wac"))
    price = F.when(max_disc > 0, F.greatest(price, F.col("retail_price") - max_disc)).otherwise(price)
    up = F.ceil(price * 4) / 4.0
    # Rounding up never lifts the price to the retail price or above.
    price = F.when(up < F.col("retail_price"), up).otherwise(F.floor(price * 4) / 4.0)
    return r.select(*SKU, "tier", "tm", "wac", "retail_price", m.alias("wholesale_margin"),
                    price.alias("wholesale_price"))


def revenue_tiers(order_lines, shop_orders, warehouses, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """``(region, product_id, tier)``: products by their running share of the region's
    revenue, the largest first and their own included: under 30%, 60% and 80%, and the rest."""
    sold = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).join(
        F.broadcast(warehouses.select("warehouse_id", "region")), "warehouse_id")
    nmv = reliable_checkpoint(sold.groupBy("region", "product_id").agg(F.sum("nmv").alias("nmv")))
    ranked = running_total(nmv, "nmv", "product_id", by=["region"]).join(nmv.groupBy("region").agg(F.sum("nmv").alias("total")), "region")
    share = div(F.col("running"), F.col("total"))
    return ranked.select("region", "product_id", F.when(share < 0.3, 1).when(share < 0.6, 2).when(share < 0.8, 3).otherwise(4).alias("tier"))


def wholesale_prices(order_lines, shop_orders, packs, products, costs, targets, warehouses, *,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Wholesale unit prices per SKU row by the product's revenue tier in the region."""

    cur = realised_prices(order_lines, shop_orders, costs, as_of=as_of, days=30).filter(F.col("wac") > 0)
    tiers = revenue_tiers(order_lines, shop_orders, warehouses, as_of=as_of)
    vtw = value_to_weight(order_lines, shop_orders, packs, products, warehouses, as_of=as_of).select(
        *SKU, (F.col("ratio") < 1).alias("low_value"))
    wh = F.broadcast(warehouses.select("warehouse_id", "region"))
    r = cur.join(vtw, SKU, "left").join(wh, "warehouse_id").join(tiers, ["region", "product_id"], "left").join(
        products.select("product_id", "brand", "cat"), "product_id", "left")
    brand_tm, cat_tm = target_margin_for(targets, as_of=as_of)
    r = r.join(brand_tm, ["region", "brand", "cat"], "left").join(cat_tm, ["region", "cat"], "left")
    r = r.withColumn("tier", F.coalesce("tier", F.lit(4))).withColumn("tm", F.coalesce("tm", "cat_tm", F.lit(DEFAULT_TARGET_MARGIN))) \
        .withColumn("retail_price", F.col("price"))
    return wholesale_prices_from(r)


def wholesale_cart_rules_from(prices: DataFrame, packs: DataFrame, *, budget: float = 25000.0,
                              budget_tier1: float = 20000.0, budget_no_margin: float = 10000.0) -> DataFrame:
    """Cart rule per wholesale pack: ``ceil(budget / pack price)``; the
    budget is smaller for tier 1 and at a margin of 0 or less.  Of a product
    with several packs the smallest is hidden."""
    pk = packs.dropDuplicates(["pack_id"]).filter(F.col("deleted_at").isNull()).select("product_id", "pack_id", "buc")
    j = prices.join(pk, "product_id")
    pack_price = F.col("wholesale_price") * F.col("buc")
    b = F.when(F.col("wholesale_margin") <= 0, budget_no_margin).when(F.col("tier") == 1, budget_tier1) \
        .otherwise(budget)
    w = Window.partitionBy(*SKU)
    smallest = F.row_number().over(w.orderBy("buc", "pack_id")) == 1
    several = F.count(F.lit(1)).over(w) > 1
    return j.select(*SKU, "pack_id", "buc", pack_price.alias("pack_price"),
                    F.ceil(b / pack_price).cast("bigint").alias("cart_rule"),
                    (~(smallest & several)).alias("visible"))


def wholesale_cart_rules(order_lines, shop_orders, packs, products, costs, targets, warehouses, *,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return wholesale_cart_rules_from(
        wholesale_prices(order_lines, shop_orders, packs, products, costs, targets, warehouses, as_of=as_of), packs)


# ---------------------------------------------------------------- entry points


def run_step_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return step_prices(t.scraped_listings, t.costs, t.order_lines, t.shop_orders, t.products, t.packs, t.targets,
                       t.warehouses)


def run_daily_cart_reset(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_cart_reset(t.order_lines, t.shop_orders, t.stock_close, t.products, t.warehouses)


def run_markdown_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return markdown_prices(t.order_lines, t.shop_orders, t.costs, t.stock_close, t.products, t.warehouses, t.targets,
                           t.product_settings)


def run_position_matrix_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return position_matrix_prices(t.scraped_listings, t.costs, t.order_lines, t.shop_orders, t.products, t.packs,
                                  t.targets, t.warehouses, t.product_settings)


def run_margin_defence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return margin_defence(t.costs, t.order_lines, t.shop_orders, t.warehouses)


def run_apply_guardrails(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return guard_logged_decisions(t.price_actions, t.scraped_listings, t.costs, t.products, t.packs, t.targets,
                                  t.warehouses, t.order_lines, t.shop_orders, set_minimums(t.product_settings, t.costs))


def run_wholesale_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wholesale_prices(t.order_lines, t.shop_orders, t.packs, t.products, t.costs, t.targets, t.warehouses)


def run_wholesale_cart_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wholesale_cart_rules(t.order_lines, t.shop_orders, t.packs, t.products, t.costs, t.targets, t.warehouses)
