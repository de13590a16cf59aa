"""Demand benchmarks, performance status and achievement against them.

A SKU row's benchmark is what it sells on a good in-stock day: the p80 of
daily units and buyers over the in-stock days of the last 240 days (the most
recent week left out), with weekly and month-to-date equivalents.  Every
status, achievement ratio and stock-health bucket compares actual sales with
those benchmarks.

All windows here are partitioned by SKU row and hold at most one row per day
of the lookback, so their size is bounded by the calendar and not by the
data volume; the hot product is spread over its warehouses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS, SALES_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, hour_start, percentiles, ts
from ..session import reliable_checkpoint
from ..sources import Tables
from .costs import cost_as_of
from .demand import intraday_share
from .sales import valid_lines
from .stock import (daily_close, days_on_hand_from, latest_stock, running_rate_from, sales_stock_panel_from,
                    zero_demand_skus)

SKU = ["product_id", "warehouse_id"]

# Status labels of a blended achievement ratio, from the lowest band up.
STATUS_BANDS = ((0.4, "Critical"), (0.7, "Struggling"), (0.9, "Underperforming"))
ON_TRACK_MAX, STAR_MIN = 1.15, 1.75
NO_DATA = "No Data"

DEFAULT_DAILY_BENCHMARK = 5.0


def status_label(r: Column) -> Column:
    """Label of a blended ratio: 0 or NULL is No Data; ``<`` bands below, ``<=``
    1.15 On Track, then Over Achiever up to 1.75 and Star Performer above."""
    e = F.when(r.isNull() | (r == 0), F.lit(NO_DATA))
    for hi, label in STATUS_BANDS:
        e = e.when(r < hi, label)
    return e.when(r <= ON_TRACK_MAX, "On Track").when(r < STAR_MIN, "Over Achiever").otherwise("Star Performer")


def demand_panel(order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame, *,
                 as_of: _dt.datetime = DEFAULT_AS_OF, days: int = SALES_LOOKBACK_DAYS) -> DataFrame:
    """Daily units, revenue and buyers per SKU row with opening and closing
    stock and the in-stock flag, on days ``[today - days, today)``."""
    today = as_date(as_of)
    lo = today - _dt.timedelta(days=days)
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(F.col("day") < day_lit(today))
    daily = f.groupBy(*SKU, "day").agg(
        F.sum("units").alias("units"), F.sum("nmv").alias("nmv"), F.countDistinct("retailer_id").alias("retailers")
    )
    panel = sales_stock_panel_from(daily, daily_close(stock_close, lo_day=lo, hi_day=today))
    return panel.join(daily.select(*SKU, "day", "retailers"), [*SKU, "day"], "left").withColumn(
        "retailers", F.coalesce(F.col("retailers"), F.lit(0)).cast("bigint")
    )


def demand_benchmarks_from(panel: DataFrame, products: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                           days: int = SALES_LOOKBACK_DAYS, skip_days: int = 7, q: float = 0.8,
                           min_week_days: int = 4, min_months: int = 3) -> DataFrame:
    """Daily, weekly and month-to-date benchmarks of units and buyers.

    * daily: p80, mean and deviation over in-stock days of
      ``[today - days, today - skip_days)``;
    * weekly: p80 of 7-day sums ending on each day that has at least
      ``min_week_days`` in-stock days;
    * month to date: p80 over earlier months of the total sold by the same
      day of the month, given at least ``min_months`` months.

    The daily benchmark falls back from the history to this month's in-stock
    mean (new SKU rows), then the brand-category median, the category
    median and finally 5 a day; weekly and month-to-date fall back to the
    daily benchmark times 7 or the elapsed days of the month.
    """
    today = as_date(as_of)
    month_start = today.replace(day=1)
    dom = (today - month_start).days  # complete days of this month
    lo, hi = day_lit(today - _dt.timedelta(days=days)), day_lit(today - _dt.timedelta(days=skip_days))
    p = panel.filter((F.col("day") >= lo) & (F.col("day") < day_lit(today)))
    # One pass over the panel: each figure reads the days that count for it.
    stocked = F.col("in_stock")
    old, new = stocked & (F.col("day") < hi), stocked & (F.col("day") >= day_lit(month_start))
    per_sku = p.groupBy(*SKU).agg(
        F.count_if(old).alias("stock_days"),
        percentiles(F.when(old, F.col("units").cast("double")), [q]).getItem(0).alias("p80_units"),
        percentiles(F.when(old, F.col("retailers").cast("double")), [q]).getItem(0).alias("p80_retailers"),
        F.avg(F.when(old, F.col("units"))).alias("mean_units"),
        F.stddev_samp(F.when(old, F.col("units"))).alias("sd_units"),
        F.avg(F.when(new, F.col("units"))).alias("_new_units"),
        F.avg(F.when(new, F.col("retailers"))).alias("_new_retailers"),
        F.min(F.when(F.col("units") > 0, F.col("day"))).alias("first_sale"),
    )
    # Weekly: 7-day windows over the day number, so missing days count as
    # unsold and out of stock.
    dn = F.datediff(F.col("day"), F.lit("2000-01-01").cast("date"))
    w7 = Window.partitionBy(*SKU).orderBy(dn).rangeBetween(-6, 0)
    wk = p.filter(F.col("day") < hi).select(
        *SKU, F.sum("units").over(w7).alias("u7"), F.sum("retailers").over(w7).alias("r7"),
        F.sum(F.col("in_stock").cast("int")).over(w7).alias("s7"),
    ).filter(F.col("s7") >= min_week_days)
    weekly = wk.groupBy(*SKU).agg(
        percentiles(F.col("u7").cast("double"), [q]).getItem(0).alias("p80_units_7d"),
        percentiles(F.col("r7").cast("double"), [q]).getItem(0).alias("p80_retailers_7d"),
    )
    # Month to date: totals of earlier months up to the same day of month.
    mp = p.filter((F.col("day") < day_lit(month_start)) & (F.dayofmonth("day") <= F.lit(max(dom, 1))))
    months = mp.groupBy(*SKU, F.trunc("day", "month").alias("m")).agg(
        F.sum("units").alias("mu"), F.sum("retailers").alias("mr")
    )
    mtd = months.groupBy(*SKU).agg(
        F.count(F.lit(1)).alias("months"),
        percentiles(F.col("mu").cast("double"), [q]).getItem(0).alias("_mu"),
        percentiles(F.col("mr").cast("double"), [q]).getItem(0).alias("_mr"),
    ).filter(F.col("months") >= min_months)
    b = (per_sku.join(weekly, SKU, "left").join(mtd, SKU, "left")
         .join(products.select("product_id", "brand", "cat"), "product_id", "left"))
    is_new = F.coalesce(F.col("first_sale") >= day_lit(month_start), F.lit(False))
    own_u = F.when(is_new, F.coalesce("_new_units", "p80_units")).otherwise(F.coalesce("p80_units", "_new_units"))
    own_r = F.when(is_new, F.coalesce("_new_retailers", "p80_retailers")).otherwise(
        F.coalesce("p80_retailers", "_new_retailers"))
    # The medians of brands and categories read these rows again.
    b = reliable_checkpoint(b.withColumn("_own_u", own_u).withColumn("_own_r", own_r))
    bc = b.groupBy("brand", "cat").agg(F.median("_own_u").alias("_bc_u"), F.median("_own_r").alias("_bc_r"))
    c = b.groupBy("cat").agg(F.median("_own_u").alias("_c_u"), F.median("_own_r").alias("_c_r"))
    b = b.join(bc, ["brand", "cat"], "left").join(c, "cat", "left")
    dflt = F.lit(DEFAULT_DAILY_BENCHMARK)
    bench_u = F.coalesce("_own_u", "_bc_u", "_c_u", dflt)
    bench_r = F.coalesce("_own_r", "_bc_r", "_c_r", dflt)
    source = (F.when(is_new & F.col("_new_units").isNotNull(), "this_month")
              .when(F.col("p80_units").isNotNull(), "history")
              .when(F.col("_new_units").isNotNull(), "this_month")
              .when(F.col("_bc_u").isNotNull(), "brand_cat")
              .when(F.col("_c_u").isNotNull(), "cat").otherwise("default"))
    b = b.withColumn("bench_units", bench_u).withColumn("bench_retailers", bench_r)
    mdays = F.lit(float(max(dom, 1)))
    return b.select(
        *SKU,
        F.coalesce(F.col("stock_days"), F.lit(0)).cast("bigint").alias("stock_days"),
        "bench_units", "bench_retailers", source.alias("bench_source"),
        F.coalesce("mean_units", F.lit(0.0)).alias("mean_units"),
        F.coalesce("sd_units", F.lit(0.0)).alias("sd_units"),
        F.coalesce("p80_units_7d", F.col("bench_units") * 7).alias("bench_units_7d"),
        F.coalesce("p80_retailers_7d", F.col("bench_retailers") * 7).alias("bench_retailers_7d"),
        F.coalesce("_mu", F.col("bench_units") * mdays).alias("bench_units_mtd"),
        F.coalesce("_mr", F.col("bench_retailers") * mdays).alias("bench_retailers_mtd"),
    )


def demand_benchmarks(order_lines, shop_orders, stock_close, products, *,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of)
    return demand_benchmarks_from(panel, products, as_of=as_of)


def period_actuals(panel: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Yesterday, last-7-day and month-to-date units and buyers with the
    in-stock days of each period."""
    today = as_date(as_of)
    d = F.col("day")
    yday = d == day_lit(today - _dt.timedelta(days=1))
    wk = d >= day_lit(today - _dt.timedelta(days=7))
    mtd = d >= day_lit(today.replace(day=1))
    st = F.col("in_stock")

    def s(cond, c):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("double")

    return panel.filter(d >= day_lit(min(today - _dt.timedelta(days=7), today.replace(day=1)))).groupBy(*SKU).agg(
        s(yday, "units").alias("units_yday"), s(yday, "retailers").alias("retailers_yday"),
        s(wk, "units").alias("units_7d"), s(wk, "retailers").alias("retailers_7d"),
        s(mtd, "units").alias("units_mtd"), s(mtd, "retailers").alias("retailers_mtd"),
        F.count_if(yday & st).alias("stock_yday"), F.count_if(wk & st).alias("stock_7d"),
        F.count_if(mtd & st).alias("stock_mtd"),
    )


def _blend(ry: Column, rw: Column, rm: Column, wy: Column, ww: Column, wm: Column) -> Column:
    """Weighted mean of the available ratios; NULL when no weight is left."""
    parts = [(r, w) for r, w in ((ry, wy), (rw, ww), (rm, wm))]
    num = sum(F.coalesce(r * w, F.lit(0.0)) for r, w in parts)
    den = sum(F.when(r.isNotNull(), w).otherwise(F.lit(0.0)) for r, w in parts)
    return F.when(den > 0, num / den)


def performance_status_from(bench: DataFrame, actual: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                            weights: tuple[float, float, float] = (0.2, 0.4, 0.4), cap: float = 3.0,
                            raise_above: float = 1.1, floor: float = DEFAULT_DAILY_BENCHMARK) -> DataFrame:
    """Blend yesterday, week and month achievement into a status.

    Each ratio is actual over benchmark, capped at ``cap``; the weights are
    scaled by the period's in-stock share and renormalised, and the month has
    no weight before the third day.  A blend above ``raise_above`` raises the
    benchmarks by half a deviation a day and the ratios, rounded to 2
    places, are blended again.  Benchmarks are floored at ``floor`` a day
    only afterwards.
    """
    today = as_date(as_of)
    dom = (today - today.replace(day=1)).days
    j = bench.join(actual, SKU, "left").na.fill(0.0, [c for c in actual.columns if c not in SKU])
    wy0, ww0, wm0 = weights
    wy = F.lit(wy0) * F.least(F.col("stock_yday").cast("double"), F.lit(1.0))
    ww = F.lit(ww0) * F.col("stock_7d") / 7.0
    wm = F.lit(wm0 if dom >= 3 else 0.0) * (F.col("stock_mtd") / float(max(dom, 1)))

    def ratio(a, b_):
        return F.least(div(F.col(a), b_), F.lit(cap))

    def blended(kind, bu, bw, bm, rnd):
        ry, rw, rm = ratio(f"{kind}_yday", bu), ratio(f"{kind}_7d", bw), ratio(f"{kind}_mtd", bm)
        if rnd:
            ry, rw, rm = F.round(ry, 2), F.round(rw, 2), F.round(rm, 2)
        return _blend(ry, rw, rm, wy, ww, wm), ry, rw, rm

    out = j
    for kind in ("units", "retailers"):
        bu, bw, bm = F.col(f"bench_{kind}"), F.col(f"bench_{kind}_7d"), F.col(f"bench_{kind}_mtd")
        first, _, _, _ = blended(kind, bu, bw, bm, False)
        sd = F.col("sd_units") if kind == "units" else F.lit(0.0)
        bump = F.when(first > raise_above, 0.5 * sd).otherwise(F.lit(0.0))
        out = out.withColumn(f"_bu_{kind}", bu + bump).withColumn(f"_bw_{kind}", bw + bump * 7).withColumn(
            f"_bm_{kind}", bm + bump * float(max(dom, 1)))
        final, ry, rw, rm = blended(kind, F.col(f"_bu_{kind}"), F.col(f"_bw_{kind}"), F.col(f"_bm_{kind}"), True)
        out = out.withColumn(f"{kind}_ratio_yday", ry).withColumn(f"{kind}_ratio_7d", rw).withColumn(
            f"{kind}_ratio_mtd", rm).withColumn(f"{kind}_blend", final)
    fl = F.lit(floor)
    return out.select(
        *SKU,
        F.greatest(F.col("_bu_units"), fl).alias("target_units"),
        F.greatest(F.col("_bu_retailers"), F.lit(1.0)).alias("target_retailers"),
        "units_ratio_yday", "units_ratio_7d", "units_ratio_mtd", "units_blend",
        "retailers_ratio_yday", "retailers_ratio_7d", "retailers_ratio_mtd", "retailers_blend",
        status_label(F.col("units_blend")).alias("status"),
        status_label(F.col("retailers_blend")).alias("retailers_status"),
        status_label(F.col("units_ratio_yday")).alias("yesterday_status"),
        F.coalesce(F.col("units_blend") > ON_TRACK_MAX, F.lit(False)).alias("is_high"),
        F.coalesce(F.col("units_blend") >= STAR_MIN, F.lit(False)).alias("is_star"),
    )


def performance_status(order_lines, shop_orders, stock_close, products, *,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of)
    bench = demand_benchmarks_from(panel, products, as_of=as_of)
    return performance_status_from(bench, period_actuals(panel, as_of), as_of=as_of)


def yesterday_achievement(order_lines, shop_orders, stock_close, products, *,
                          as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unit and buyer ratios to the daily benchmarks for SKU rows stocked at
    both yesterday's opening and close."""
    yday = as_date(as_of) - _dt.timedelta(days=1)
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of)
    bench = demand_benchmarks_from(panel, products, as_of=as_of)
    y = panel.filter((F.col("day") == day_lit(yday)) & (F.col("opening") > 0) & (F.col("closing") > 0))
    j = y.join(bench, SKU)
    ur = div(F.col("units").cast("double"), F.col("bench_units"))
    rr = div(F.col("retailers").cast("double"), F.col("bench_retailers"))
    return j.select(
        *SKU, F.col("day"), "opening", "closing", "units", "retailers", "nmv", "bench_units", "bench_retailers",
        ur.alias("unit_ratio"), rr.alias("retailer_ratio"), status_label(ur).alias("status"),
    )


def _hourly_curve(f: DataFrame, keys: list[str]) -> DataFrame:
    """Share of units per hour of day (24 rows per key at most)."""
    h = f.groupBy(*keys, F.hour("created_at").alias("hr")).agg(F.sum("units").alias("u"))
    tot = F.sum("u").over(Window.partitionBy(*keys))
    return h.select(*keys, "hr", div(F.col("u").cast("double"), tot).alias("share"), tot.alias("curve_units"))


def in_stock_share(order_lines, shop_orders, stock_close, products, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   days: int = FEATURE_LOOKBACK_DAYS, min_units: int = 30) -> DataFrame:
    """Share of a normal day's demand that fell in today's elapsed in-stock
    hours, per SKU row.

    The normal day is the SKU row's own hourly curve over ``days`` (with at
    least ``min_units`` units), else its warehouse-category curve.  Today is
    in stock from midnight until the hour in which today's cumulative sales
    reach the latest closing stock; elapsed hours end before the current one.
    Without the warehouse-category curve the job falls back to the
    typical pre-hour share of units.
    """
    today = as_date(as_of)
    h = as_of.hour
    hist = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(F.col("day") < day_lit(today))
    pr = products.select("product_id", "cat")
    own = _hourly_curve(hist, SKU).filter(F.col("curve_units") >= min_units)
    grp = _hourly_curve(hist.join(pr, "product_id"), ["warehouse_id", "cat"])
    stock = latest_stock(stock_close, as_of=as_of).select(*SKU, "stock")
    tod = valid_lines(order_lines, shop_orders, as_of=hour_start(as_of), lookback_days=0).filter(
        F.col("day") == day_lit(today))
    th = tod.groupBy(*SKU, F.hour("created_at").alias("hr")).agg(F.sum("units").alias("u"))
    cum = F.sum("u").over(Window.partitionBy(*SKU).orderBy("hr").rowsBetween(Window.unboundedPreceding, 0))
    out_hr = th.withColumn("_cum", cum).join(stock, SKU).filter(F.col("_cum") >= F.col("stock")).groupBy(*SKU).agg(
        F.min("hr").alias("stockout_hour"))
    rows = stock.filter(F.col("stock") > 0).join(pr, "product_id", "left").join(out_hr, SKU, "left")
    rows = rows.withColumn("in_stock_until", F.least(F.coalesce(F.col("stockout_hour") + 1, F.lit(24)), F.lit(h)))
    own_s = own.join(rows.select(*SKU, "in_stock_until"), SKU).filter(F.col("hr") < F.col("in_stock_until")) \
        .groupBy(*SKU).agg(F.sum("share").alias("own_share"))
    own_any = own.select(*SKU).distinct().withColumn("_own", F.lit(True))
    grp_rows = rows.select(*SKU, "cat", "in_stock_until").join(grp, ["warehouse_id", "cat"]) \
        .filter(F.col("hr") < F.col("in_stock_until")).groupBy(*SKU).agg(F.sum("share").alias("group_share"))
    typical = intraday_share(order_lines, shop_orders, products, as_of=as_of).select(
        "warehouse_id", "cat", F.col("uth_unit_share").alias("typical_share"))
    j = (rows.join(own_any, SKU, "left").join(own_s, SKU, "left").join(grp_rows, SKU, "left")
         .join(typical, ["warehouse_id", "cat"], "left"))
    has_own = F.coalesce(F.col("_own"), F.lit(False))
    share = F.when(has_own, F.coalesce("own_share", F.lit(0.0))).otherwise(
        F.coalesce("group_share", "typical_share"))
    src = F.when(has_own, "own").when(F.col("group_share").isNotNull(), "warehouse_cat").when(
        F.col("typical_share").isNotNull(), "typical").otherwise("none")
    return j.select(*SKU, "stock", F.col("in_stock_until").cast("int").alias("in_stock_hours"),
                    F.col("stockout_hour").cast("int"), share.alias("in_stock_share"), src.alias("share_source"))


def turnover_target(stock_close, order_lines, shop_orders, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                    min_value: float = 1000.0, min_doh: float = 4.0, slow_doh: float = 30.0,
                    clamp: tuple[float, float] = (7.0, 30.0), floor: float = 5.0, share: float = 0.12) -> DataFrame:
    """Daily unit target that would clear slow stock within a bounded number
    of days.

    With ``s = max(current stock, yesterday's close)`` (both positive), a
    stock value above ``min_value`` and days on hand above ``min_doh``:
    when yesterday's days on hand exceed ``slow_doh`` the target is
    ``max(s / clamp(min(0.6 DOH_yesterday, 0.85 DOH_mtd)), floor)``, otherwise
    ``share * s``; rounded to whole units.
    """
    today = as_date(as_of)
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of, days=90)
    rate = running_rate_from(panel.select(*SKU, "day", "units", "closing"), as_of=as_of)
    cur = latest_stock(stock_close, as_of=as_of).select(*SKU, F.col("stock").alias("current"))
    yclose = daily_close(stock_close, lo_day=today - _dt.timedelta(days=1), hi_day=today).select(
        *SKU, F.col("close").alias("close_yday"))
    mstart = today.replace(day=1)
    elapsed = max((today - mstart).days, 1)
    mtd = panel.filter(F.col("day") >= day_lit(mstart)).groupBy(*SKU).agg(F.sum("units").alias("units_mtd"))
    wac = cost_as_of(costs, as_of=as_of).select("product_id", "wac_p")
    j = cur.join(yclose, SKU).join(rate, SKU, "left").join(mtd, SKU, "left").join(wac, "product_id", "left")
    s = F.greatest(F.col("current"), F.col("close_yday"))
    rr = F.coalesce(F.col("in_stock_rr"), F.lit(0.0))
    doh_now = F.when(rr > 0, s / rr).otherwise(F.lit(999.0))
    doh_y = F.when(rr > 0, F.col("close_yday") / rr).otherwise(F.lit(999.0))
    mtd_rate = F.coalesce(F.col("units_mtd"), F.lit(0)) / float(elapsed)
    doh_m = F.when(mtd_rate > 0, s / mtd_rate).otherwise(F.lit(999.0))
    days_to_clear = F.least(F.greatest(F.least(0.6 * doh_y, 0.85 * doh_m), F.lit(clamp[0])), F.lit(clamp[1]))
    target = F.when(doh_y > slow_doh, F.greatest(s / days_to_clear, F.lit(floor))).otherwise(share * s)
    ok = (F.col("current") > 0) & (F.col("close_yday") > 0) & (s * F.coalesce("wac_p", F.lit(0.0)) > min_value) & (
        doh_now > min_doh)
    return j.filter(ok).select(
        *SKU, s.cast("bigint").alias("stock"), (s * F.col("wac_p")).alias("stock_value"),
        doh_now.alias("doh"), doh_y.alias("doh_yday"), doh_m.alias("doh_mtd"),
        F.round(target, 0).cast("bigint").alias("target_units"),
    )


def stock_health(stock_close, order_lines, shop_orders, products, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                 band_sd: float = 3.0, trend: float = 0.1) -> DataFrame:
    """Stock-health bucket per SKU row with a summary per bucket.

    Out of Stock without stock; Zero Demand for stocked rows that barely sell;
    otherwise today's projected close (sales before the current hour over the
    typical share of the day sold by then) against ``p80 +- band_sd * sd``:
    Above, On or Below Benchmark.  The trend compares the projection with
    yesterday's units at +-``trend``.  ``bucket_skus`` and ``bucket_share`` summarise
    the buckets from one small aggregate joined back.
    """
    today = as_date(as_of)
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of)
    bench = demand_benchmarks_from(panel, products, as_of=as_of)
    stock = latest_stock(stock_close, as_of=as_of).select(*SKU, "stock")
    zero = zero_demand_skus(order_lines, shop_orders, stock_close, products, as_of=as_of).select(
        *SKU, F.lit(True).alias("_zero"))
    uth = valid_lines(order_lines, shop_orders, as_of=hour_start(as_of), lookback_days=0).filter(
        F.col("day") == day_lit(today)).groupBy(*SKU).agg(F.sum("units").alias("uth_units"))
    share = intraday_share(order_lines, shop_orders, products, as_of=as_of).select(
        "warehouse_id", "cat", "uth_unit_share")
    yday = panel.filter(F.col("day") == day_lit(today - _dt.timedelta(days=1))).select(
        *SKU, F.col("units").alias("units_yday"))
    j = (stock.join(bench, SKU, "left").join(zero, SKU, "left").join(uth, SKU, "left").join(yday, SKU, "left")
         .join(products.select("product_id", "cat"), "product_id", "left").join(share, ["warehouse_id", "cat"], "left"))
    uthu = F.coalesce(F.col("uth_units"), F.lit(0)).cast("double")
    projected = F.when(F.col("uth_unit_share") > 0, uthu / F.col("uth_unit_share")).otherwise(uthu)
    hi = F.col("bench_units") + band_sd * F.col("sd_units")
    lo = F.col("bench_units") - band_sd * F.col("sd_units")
    bucket = (F.when(F.coalesce(F.col("stock"), F.lit(0)) <= 0, "Out of Stock")
              .when(F.coalesce(F.col("_zero"), F.lit(False)), "Zero Demand")
              .when(projected > hi, "Above Benchmark").when(projected < lo, "Below Benchmark")
              .otherwise("On Benchmark"))
    yu = F.coalesce(F.col("units_yday"), F.lit(0)).cast("double")
    tr = (F.when(yu == 0, F.when(projected > 0, "Up").otherwise("Flat"))
          .when(projected > yu * (1 + trend), "Up").when(projected < yu * (1 - trend), "Down").otherwise("Flat"))
    rows = j.select(*SKU, "stock", "bench_units", "sd_units", uthu.alias("uth_units"),
                    projected.alias("projected_units"), yu.alias("units_yday"), bucket.alias("bucket"),
                    tr.alias("trend"))
    summary = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("bucket_skus"))
    summary = summary.withColumn("bucket_share", F.col("bucket_skus") / F.sum("bucket_skus").over(Window.partitionBy()))
    # The summary has one row per bucket (five at most), so broadcasting it is bounded.
    return rows.join(F.broadcast(summary), "bucket").select(*SKU, *[c for c in rows.columns if c not in SKU],
                                                            "bucket_skus", "bucket_share")


def uth_achievement(order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 30,
                    lag_hours: int = 4, band: float = 0.1) -> DataFrame:
    """Achievement now and ``lag_hours`` earlier against last month's hourly
    curve, with the trend between them and discount flags.

    The expected sales by an hour are the SKU row's mean daily units over
    the last ``days`` days times the share of its units sold before that
    hour on those days.  Sales so far exclude the current hour.
    """
    today = as_date(as_of)
    h = as_of.hour
    h0 = max(h - lag_hours, 0)
    hist = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(F.col("day") < day_lit(today))
    curve = _hourly_curve(hist, SKU)
    exp = curve.groupBy(*SKU).agg(
        F.sum(F.when(F.col("hr") < h, F.col("share"))).alias("share_now"),
        F.sum(F.when(F.col("hr") < h0, F.col("share"))).alias("share_then"),
        F.first("curve_units").alias("_units"),
    ).withColumn("meandaily_units", F.col("_units") / float(days))
    tod = valid_lines(order_lines, shop_orders, as_of=hour_start(as_of), lookback_days=0).filter(
        F.col("day") == day_lit(today))
    hr = F.hour("created_at")
    act = tod.groupBy(*SKU).agg(
        F.sum("units").alias("uth_units"),
        F.coalesce(F.sum(F.when(hr < h0, F.col("units"))), F.lit(0)).alias("units_then"),
        F.sum("nmv").alias("uth_nmv"),
        F.max(F.col("sku_discount") > 0).alias("has_sku_discount"),
        F.max(F.col("qty_discount") > 0).alias("has_qty_discount"),
    )
    j = exp.join(act, SKU, "full")
    exp_now = F.col("meandaily_units") * F.coalesce("share_now", F.lit(0.0))
    exp_then = F.col("meandaily_units") * F.coalesce("share_then", F.lit(0.0))
    a_now = div(F.coalesce("uth_units", F.lit(0)).cast("double"), exp_now)
    a_then = div(F.coalesce("units_then", F.lit(0)).cast("double"), exp_then)
    delta = a_now - a_then
    trend = F.when(delta.isNull(), "Unknown").when(delta > band, "Improving").when(delta < -band, "Declining") \
        .otherwise("Stable")
    return j.select(
        *SKU, F.coalesce("uth_units", F.lit(0)).cast("bigint").alias("uth_units"),
        exp_now.alias("expected_now"), a_now.alias("achievement_now"),
        F.coalesce("units_then", F.lit(0)).cast("bigint").alias("units_then"),
        exp_then.alias("expected_then"), a_then.alias("achievement_then"), trend.alias("trend"),
        div(F.col("uth_nmv"), F.col("uth_units")).alias("net_unit_price"),
        F.coalesce("has_sku_discount", F.lit(False)).alias("has_sku_discount"),
        F.coalesce("has_qty_discount", F.lit(False)).alias("has_qty_discount"),
    )


def days_on_hand_now(order_lines, shop_orders, stock_close, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days on hand from the demand panel (no costing needed)."""
    panel = demand_panel(order_lines, shop_orders, stock_close, as_of=as_of, days=90)
    rate = running_rate_from(panel, as_of=as_of)
    return days_on_hand_from(latest_stock(stock_close, as_of=as_of), rate)


# ---------------------------------------------------------------- entry points


def run_demand_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_benchmarks(t.order_lines, t.shop_orders, t.stock_close, t.products)


def run_performance_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance_status(t.order_lines, t.shop_orders, t.stock_close, t.products)


def run_yesterday_achievement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yesterday_achievement(t.order_lines, t.shop_orders, t.stock_close, t.products)


def run_in_stock_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return in_stock_share(t.order_lines, t.shop_orders, t.stock_close, t.products)


def run_turnover_target(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return turnover_target(t.stock_close, t.order_lines, t.shop_orders, t.costs)


def run_stock_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_health(t.stock_close, t.order_lines, t.shop_orders, t.products)


def run_uth_achievement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return uth_achievement(t.order_lines, t.shop_orders)
