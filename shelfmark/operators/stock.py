"""Closing stock, the daily sales-stock panel and the stock-driven features.

Stock arrives as near-midnight observations per SKU row; a day's close is its
latest observation.  All windows here partition by SKU row and order by day,
so a partition holds at most the days of one SKU row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, DOH_NO_RATE, FEATURE_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, ts
from ..functions.sqltext import AS_OF_SQL, costs_cte, daily_close_cte, valid_lines_cte
from ..sources import Tables
from .costs import cost_as_of
from .sales import daily_sku_sales, valid_lines

SKU = ["product_id", "warehouse_id"]


def daily_close(stock_close: DataFrame, *, lo_day: _dt.date | None = None, hi_day: _dt.date | None = None) -> DataFrame:
    """Per SKU row and day, ``available`` of that day's latest observation
    (``close`` may be NULL); optionally restricted to ``[lo_day, hi_day)``."""
    s = stock_close.select(*SKU, "available", "observed_at")
    if lo_day is not None:
        s = s.filter(F.col("observed_at") >= ts(_dt.datetime.combine(lo_day, _dt.time())))
    if hi_day is not None:
        s = s.filter(F.col("observed_at") < ts(_dt.datetime.combine(hi_day, _dt.time())))
    s = s.withColumn("day", F.to_date("observed_at"))
    return s.groupBy(*SKU, "day").agg(
        F.max_by("available", F.struct("observed_at", "available")).alias("close")
    )


def latest_stock(stock_close: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest observation before ``as_of`` per SKU row: ``stock`` (may be NULL)."""
    s = stock_close.filter(F.col("observed_at") < ts(as_of))
    return s.groupBy(*SKU).agg(
        F.max_by("available", F.struct("observed_at", "available")).alias("stock"),
        F.max("observed_at").alias("observed_at"),
    )


def sales_stock_panel_from(daily: DataFrame, closes: DataFrame) -> DataFrame:
    """Full outer join of daily sales and daily closes with the opening
    stock (the previous close row) and the in-stock flag."""
    s = daily.select(*SKU, "day", "units", "nmv")
    c = closes.select(*SKU, "day", "close", F.lit(True).alias("_has_close"))
    p = s.join(c, [*SKU, "day"], "full")
    w = Window.partitionBy(*SKU).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("_has_close"), F.struct(F.col("close").alias("c"))), ignorenulls=True).over(w)
    p = p.withColumn("opening", prev.getField("c"))
    return p.select(
        *SKU, "day",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("nmv"), F.lit(0.0)).alias("nmv"),
        F.col("opening").cast("bigint").alias("opening"),
        F.col("close").cast("bigint").alias("closing"),
        F.coalesce((F.col("opening") > 0) & (F.col("close") > 0), F.lit(False)).alias("in_stock"),
    )


def sales_stock_panel(
    order_lines: DataFrame, shop_orders: DataFrame, costs: DataFrame, stock_close: DataFrame,
    *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = FEATURE_LOOKBACK_DAYS,
) -> DataFrame:
    """Daily panel per SKU row over ``[today - days, today)``."""
    today = as_date(as_of)
    lo = today - _dt.timedelta(days=days)
    daily = daily_sku_sales(order_lines, shop_orders, costs, as_of=as_of).filter(
        (F.col("day") >= day_lit(lo)) & (F.col("day") < day_lit(today))
    )
    closes = daily_close(stock_close, lo_day=lo, hi_day=today)
    return sales_stock_panel_from(daily, closes)


def daily_units(order_lines, shop_orders, *, as_of, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """Daily units and revenue per SKU row on days ``[lo, hi)`` (no costing)."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=(as_date(as_of) - lo).days)
    f = f.filter((F.col("day") >= day_lit(lo)) & (F.col("day") < day_lit(hi)))
    return f.groupBy(*SKU, "day").agg(F.sum("units").alias("units"), F.sum("nmv").alias("nmv"))


def period_totals(
    order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame,
    *, as_of: _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Yesterday, last-7-day and month-to-date units and revenue per SKU row,
    with in-stock days of the last week, in one conditional pass."""
    today = as_date(as_of)
    lo = today - _dt.timedelta(days=30)
    month_start = today.replace(day=1)
    daily = daily_units(order_lines, shop_orders, as_of=as_of, lo=lo, hi=today)
    closes = daily_close(stock_close, lo_day=lo, hi_day=today)
    p = daily.join(closes, [*SKU, "day"], "full")
    d = F.col("day")
    yday, wk = d == day_lit(today - _dt.timedelta(days=1)), d >= day_lit(today - _dt.timedelta(days=7))
    mtd = d >= day_lit(month_start)
    u, n = F.coalesce("units", F.lit(0)), F.coalesce("nmv", F.lit(0.0))

    def s(cond, x, zero):
        return F.coalesce(F.sum(F.when(cond, x)), zero)

    return p.groupBy(*SKU).agg(
        s(yday, u, F.lit(0)).cast("bigint").alias("units_yday"),
        s(yday, n, F.lit(0.0)).alias("nmv_yday"),
        s(wk, u, F.lit(0)).cast("bigint").alias("units_7d"),
        s(wk, n, F.lit(0.0)).alias("nmv_7d"),
        s(mtd, u, F.lit(0)).cast("bigint").alias("units_mtd"),
        s(mtd, n, F.lit(0.0)).alias("nmv_mtd"),
        F.count_if(wk & (F.col("close") > 0)).cast("int").alias("in_stock_days_7"),
    )


def out_of_stock_yesterday(stock_close: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """SKU rows whose closes of the last two days are both present and 0."""
    today = as_date(as_of)
    c = daily_close(stock_close, lo_day=today - _dt.timedelta(days=2), hi_day=today)
    return (
        c.groupBy(*SKU)
        .agg(F.count_if(F.col("close") == 0).alias("_zero_days"))
        .filter(F.col("_zero_days") == 2)
        .select(*SKU)
    )


def zero_demand_skus(
    order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame, products: DataFrame,
    *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = FEATURE_LOOKBACK_DAYS,
    min_days_since: int = 10, max_sale_share: float = 0.3,
) -> DataFrame:
    """Stocked SKU rows of active products restocked more than ``min_days_since``
    days ago that sold on at most ``max_sale_share`` of the days since."""
    today = as_date(as_of)
    lo = today - _dt.timedelta(days=days)
    c = daily_close(stock_close, lo_day=lo, hi_day=today)
    per = c.groupBy(*SKU).agg(
        F.max_by("close", "day").alias("_last_close"),
        F.max(F.when(F.col("close") <= 0, F.col("day"))).alias("_last_out"),
        F.min("day").alias("_first_day"),
    )
    active = products.filter(F.col("is_active")).select("product_id")
    cand = per.filter(F.col("_last_close") > 0).join(active, "product_id", "left_semi")
    restock = (
        c.join(cand.select(*SKU, "_last_out"), SKU)
        .filter(F.col("_last_out").isNotNull() & (F.col("day") > F.col("_last_out")) & (F.col("close") > 0))
        .groupBy(*SKU)
        .agg(F.min("day").alias("_restock"))
    )
    cand = cand.join(restock, SKU, "left").withColumn(
        "restock_day", F.when(F.col("_last_out").isNull(), F.col("_first_day")).otherwise(F.col("_restock"))
    ).filter(F.col("restock_day").isNotNull())
    cand = cand.withColumn("days_since", F.datediff(day_lit(today), F.col("restock_day")).cast("int"))
    cand = cand.filter(F.col("days_since") > min_days_since)
    sales = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).select(*SKU, "day")
    sale_days = (
        sales.join(cand.select(*SKU, "restock_day"), SKU)
        .filter((F.col("day") >= F.col("restock_day")) & (F.col("day") < day_lit(today)))
        .groupBy(*SKU)
        .agg(F.countDistinct("day").alias("sale_days"))
    )
    out = cand.join(sale_days, SKU, "left").withColumn(
        "sale_days", F.coalesce(F.col("sale_days"), F.lit(0)).cast("int")
    )
    return out.filter(F.col("sale_days") <= max_sale_share * F.col("days_since")).select(
        *SKU, "restock_day", "days_since", "sale_days"
    )


def running_rate_from(panel: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Expected daily units per SKU row from in-stock days.

    Days closing with stock in the last ``days`` are the sample.  With at
    least three of them in the last week, only those are used with a
    half-life of 7 days, otherwise all of them with a half-life of 14.  Units
    are capped at ``max(p95, 1)`` of the sample, weighted by
    ``exp(-0.693 * age / half_life)``; the rate is
    ``ceil(max(weighted mean, mean of the in-stock days among the last 3))``.
    It is 0 with fewer than three sample days, with no in-stock day among the
    last three, or when the four latest sample days sold nothing.
    """
    today = as_date(as_of)
    p = panel.filter(
        (F.col("day") >= day_lit(today - _dt.timedelta(days=days)))
        & (F.col("day") < day_lit(today))
        & (F.col("closing") > 0)
    ).withColumn("age", F.datediff(day_lit(today), F.col("day")))
    w = Window.partitionBy(*SKU)
    p = p.withColumn("_recent7", F.count_if(F.col("age") <= 7).over(w))
    p = p.withColumn("_use_recent", F.col("_recent7") >= 3)
    p = p.filter(~F.col("_use_recent") | (F.col("age") <= 7))
    p = p.withColumn("_hl", F.when(F.col("_use_recent"), F.lit(7.0)).otherwise(F.lit(14.0)))
    p = p.withColumn("_cap", F.greatest(F.percentile("units", 0.95).over(w), F.lit(1.0)))
    p = p.withColumn("_u", F.least(F.col("units").cast("double"), F.col("_cap")))
    p = p.withColumn("_w", F.exp(F.lit(-0.693) * F.col("age") / F.col("_hl")))
    p = p.withColumn("_rn", F.row_number().over(w.orderBy(F.col("day").desc())))
    agg = p.groupBy(*SKU).agg(
        F.count(F.lit(1)).alias("sample_days"),
        (F.sum(F.col("_u") * F.col("_w")) / F.sum("_w")).alias("weighted_mean"),
        F.avg(F.when(F.col("age") <= 3, F.col("_u"))).alias("recent_mean"),
        F.count_if((F.col("_rn") <= 4) & (F.col("units") > 0)).alias("_sold_latest4"),
        F.count_if(F.col("_rn") <= 4).alias("_latest4"),
    )
    dead = (F.col("_latest4") == 4) & (F.col("_sold_latest4") == 0)
    rate = (
        F.when((F.col("sample_days") < 3) | dead | F.col("recent_mean").isNull(), F.lit(0.0))
        .otherwise(F.ceil(F.greatest("weighted_mean", "recent_mean")).cast("double"))
    )
    return agg.select(*SKU, "sample_days", "weighted_mean", "recent_mean", rate.alias("in_stock_rr"))


def running_rate(order_lines, shop_orders, costs, stock_close, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    panel = sales_stock_panel(order_lines, shop_orders, costs, stock_close, as_of=as_of, days=90)
    return running_rate_from(panel, as_of=as_of)


def days_on_hand_from(stock: DataFrame, rate: DataFrame) -> DataFrame:
    """``stock / rate``; 0 without stock; otherwise 999 without a rate."""
    j = stock.select(*SKU, "stock").join(rate.select(*SKU, "in_stock_rr"), SKU, "left")
    doh = (
        F.when(F.coalesce(F.col("stock"), F.lit(0)) <= 0, F.lit(0.0))
        .when(F.coalesce(F.col("in_stock_rr"), F.lit(0.0)) <= 0, F.lit(DOH_NO_RATE))
        .otherwise(F.col("stock") / F.col("in_stock_rr"))
    )
    return j.select(*SKU, "stock", F.coalesce("in_stock_rr", F.lit(0.0)).alias("in_stock_rr"), doh.alias("doh"))


def days_on_hand(order_lines, shop_orders, costs, stock_close, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    rate = running_rate(order_lines, shop_orders, costs, stock_close, as_of=as_of)
    return days_on_hand_from(latest_stock(stock_close, as_of=as_of), rate)


def min_selling_qty(
    order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame,
    *, as_of: _dt.datetime = DEFAULT_AS_OF, min_share: float = 0.05,
) -> DataFrame:
    """Smallest pack carrying more than ``min_share`` of a SKU row's 120-day
    revenue, and whether current stock is positive but below it."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=FEATURE_LOOKBACK_DAYS)
    per_pack = f.groupBy(*SKU, "pack_id").agg(F.sum("nmv").alias("nmv"), F.min("buc").alias("buc"))
    w = Window.partitionBy(*SKU)
    per_pack = per_pack.withColumn("_sku_nmv", F.sum("nmv").over(w))
    agg = per_pack.groupBy(*SKU).agg(
        F.first("_sku_nmv").alias("_sku_nmv"),
        F.min(F.when(div(F.col("nmv"), F.col("_sku_nmv")) > min_share, F.col("buc"))).alias("min_buc"),
    ).filter(F.col("_sku_nmv") > 0)
    st = latest_stock(stock_close, as_of=as_of)
    j = agg.join(st, SKU, "left")
    below = F.coalesce((F.col("stock") > 0) & (F.col("stock") < F.col("min_buc")), F.lit(False))
    return j.select(*SKU, F.col("min_buc").cast("bigint"), F.col("stock").cast("bigint"), below.alias("below_min_stock"))


def _turnover_label(t: F.Column) -> F.Column:
    return (
        F.when(t.isNull(), "No Sales").when(t <= 7, "Fast").when(t <= 14, "Normal")
        .when(t <= 30, "Slow").otherwise("Very Slow")
    )


def warehouse_turnover(
    order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame,
    *, day: _dt.date = _dt.date(2026, 6, 29),
) -> DataFrame:
    """Opening stock over units sold per warehouse, for a day and month to date."""
    month_start = day.replace(day=1)
    as_of = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time())
    closes = daily_close(stock_close, lo_day=month_start - _dt.timedelta(days=1), hi_day=day)
    opening = (
        closes.filter(F.col("close").isNotNull())
        .groupBy("warehouse_id", F.date_add("day", 1).alias("day"))
        .agg(F.sum("close").alias("opening"))
    )
    units = daily_units(order_lines, shop_orders, as_of=as_of, lo=month_start, hi=day + _dt.timedelta(days=1))
    units = units.groupBy("warehouse_id", "day").agg(F.sum("units").alias("units"))
    p = opening.join(units, ["warehouse_id", "day"], "full")
    is_day = F.col("day") == day_lit(day)
    agg = p.groupBy("warehouse_id").agg(
        F.sum(F.when(is_day, F.col("opening"))).alias("opening"),
        F.sum(F.when(is_day, F.col("units"))).alias("_units"),
        F.max(F.when(is_day & (F.col("opening").isNotNull() | F.col("units").isNotNull()), F.lit(1))).alias("_present"),
        F.avg("opening").alias("_mean_open"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_mtd"),
        F.count_if(F.col("units") > 0).alias("_selling_days"),
    ).filter(F.col("_present") == 1)
    units_c = F.coalesce(F.col("_units"), F.lit(0))
    turnover = div(F.col("opening").cast("double"), units_c.cast("double"))
    mtd = F.when(
        F.col("units_mtd") > 0, F.col("_mean_open") / (F.col("units_mtd") / F.col("_selling_days"))
    )
    return agg.select(
        "warehouse_id", F.col("opening").cast("bigint"), units_c.cast("bigint").alias("units"),
        turnover.alias("turnover"), _turnover_label(turnover).alias("label"),
        F.col("units_mtd").cast("bigint"), mtd.alias("mtd_turnover"),
    )


def brand_turnover(
    order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame, products: DataFrame,
    costs: DataFrame, *, day: _dt.date = _dt.date(2026, 6, 29), top: int = 50,
) -> DataFrame:
    """Stock turnover of the ``top`` category-brand pairs by stock value."""
    start = _dt.datetime.combine(day, _dt.time())
    closes = daily_close(stock_close, lo_day=day - _dt.timedelta(days=1), hi_day=day)
    wac = cost_as_of(costs, as_of=start).select("product_id", "wac_p")
    opening = (
        closes.filter(F.col("close").isNotNull())
        .join(wac, "product_id", "left")
        .select(*SKU, F.col("close").alias("opening"), (F.col("close") * F.col("wac_p")).alias("value"))
    )
    units = daily_units(
        order_lines, shop_orders, as_of=start + _dt.timedelta(days=1), lo=day, hi=day + _dt.timedelta(days=1)
    ).select(*SKU, "units")
    p = opening.join(units, SKU, "full").join(
        products.select("product_id", "cat", "brand"), "product_id", "left"
    )
    g = p.groupBy("cat", "brand").agg(
        F.sum("value").alias("stock_value"),
        F.sum("opening").alias("opening"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
    )
    order = [F.col("stock_value").desc_nulls_last(), F.col("cat").asc_nulls_last(), F.col("brand").asc_nulls_last()]
    # A distributed top-k (TakeOrderedAndProject); the rank is then numbered
    # over the ``top`` surviving rows only.
    g = g.orderBy(*order).limit(top)
    g = g.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    turnover = div(F.col("opening").cast("double"), F.col("units").cast("double"))
    return g.select(
        "cat", "brand", F.col("rank").cast("int"), "stock_value", F.col("opening").cast("bigint"),
        F.col("units").cast("bigint"), turnover.alias("turnover"), _turnover_label(turnover).alias("label"),
    )


# ---------------------------------------------------------------- entry points


def run_sales_stock_panel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_stock_panel(t.order_lines, t.shop_orders, t.costs, t.stock_close)


def run_period_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return period_totals(t.order_lines, t.shop_orders, t.stock_close)


def run_out_of_stock_yesterday(spark: SparkSession, root: str) -> DataFrame:
    return out_of_stock_yesterday(Tables(spark, root).stock_close)


def run_zero_demand_skus(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return zero_demand_skus(t.order_lines, t.shop_orders, t.stock_close, t.products)


def run_running_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return running_rate(t.order_lines, t.shop_orders, t.costs, t.stock_close)


def run_days_on_hand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return days_on_hand(t.order_lines, t.shop_orders, t.costs, t.stock_close)


def run_min_selling_qty(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return min_selling_qty(t.order_lines, t.shop_orders, t.stock_close)


def run_warehouse_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return warehouse_turnover(t.order_lines, t.shop_orders, t.stock_close)


def run_brand_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_turnover(t.order_lines, t.shop_orders, t.stock_close, t.products, t.costs)


# ---------------------------------------------------------------- plain SQL

_DAILY_SQL = f"""{valid_lines_cte()},
daily AS (
  SELECT day, product_id, warehouse_id, sum(units) AS units, sum(nmv) AS nmv FROM valid GROUP BY ALL
), {daily_close_cte()}"""

SALES_STOCK_PANEL_SQL = f"""
WITH {_DAILY_SQL},
d AS (SELECT * FROM daily WHERE day >= DATE '2026-06-30' - 120 AND day < DATE '2026-06-30'),
c AS (SELECT * FROM closes WHERE day >= DATE '2026-06-30' - 120 AND day < DATE '2026-06-30'),
p AS (
  SELECT coalesce(d.product_id, c.product_id) AS product_id, coalesce(d.warehouse_id, c.warehouse_id) AS warehouse_id,
         coalesce(d.day, c.day) AS day, coalesce(d.units, 0) AS units, coalesce(d.nmv, 0) AS nmv,
         c.close AS closing
  FROM d FULL JOIN c ON d.product_id = c.product_id AND d.warehouse_id = c.warehouse_id AND d.day = c.day
),
o AS (
  SELECT p.*, (SELECT c2.close FROM c c2 WHERE c2.product_id = p.product_id AND c2.warehouse_id = p.warehouse_id
               AND c2.day < p.day ORDER BY c2.day DESC LIMIT 1) AS opening
  FROM p
)
SELECT product_id, warehouse_id, day, units, nmv, opening, closing,
       coalesce(opening > 0 AND closing > 0, false) AS in_stock
FROM o
"""

PERIOD_TOTALS_SQL = f"""
WITH {_DAILY_SQL},
d AS (SELECT * FROM daily WHERE day >= DATE '2026-06-30' - 30 AND day < DATE '2026-06-30'),
c AS (SELECT * FROM closes WHERE day >= DATE '2026-06-30' - 30 AND day < DATE '2026-06-30'),
p AS (
  SELECT coalesce(d.product_id, c.product_id) AS product_id, coalesce(d.warehouse_id, c.warehouse_id) AS warehouse_id,
         coalesce(d.day, c.day) AS day, coalesce(d.units, 0) AS units, coalesce(d.nmv, 0) AS nmv, c.close
  FROM d FULL JOIN c ON d.product_id = c.product_id AND d.warehouse_id = c.warehouse_id AND d.day = c.day
)
SELECT product_id, warehouse_id,
  coalesce(sum(units) FILTER (WHERE day = DATE '2026-06-29'), 0) AS units_yday,
  coalesce(sum(nmv) FILTER (WHERE day = DATE '2026-06-29'), 0) AS nmv_yday,
  coalesce(sum(units) FILTER (WHERE day >= DATE '2026-06-23'), 0) AS units_7d,
  coalesce(sum(nmv) FILTER (WHERE day >= DATE '2026-06-23'), 0) AS nmv_7d,
  coalesce(sum(units) FILTER (WHERE day >= DATE '2026-06-01'), 0) AS units_mtd,
  coalesce(sum(nmv) FILTER (WHERE day >= DATE '2026-06-01'), 0) AS nmv_mtd,
  count(*) FILTER (WHERE day >= DATE '2026-06-23' AND close > 0) AS in_stock_days_7
FROM p GROUP BY ALL
"""

OUT_OF_STOCK_YESTERDAY_SQL = f"""
WITH {daily_close_cte()}
SELECT product_id, warehouse_id FROM closes
WHERE day IN (DATE '2026-06-29', DATE '2026-06-28') AND close = 0
GROUP BY ALL HAVING count(*) = 2
"""

ZERO_DEMAND_SKUS_SQL = f"""
WITH {valid_lines_cte()}, {daily_close_cte()},
c AS (SELECT * FROM closes WHERE day >= DATE '2026-06-30' - 120 AND day < DATE '2026-06-30'),
per AS (
  SELECT product_id, warehouse_id, arg_max_null(close, day) AS last_close,
         max(day) FILTER (WHERE close <= 0) AS last_out, min(day) AS first_day
  FROM c GROUP BY ALL
),
cand AS (
  SELECT per.*, CASE WHEN last_out IS NULL THEN first_day ELSE
    (SELECT min(c.day) FROM c WHERE c.product_id = per.product_id AND c.warehouse_id = per.warehouse_id
       AND c.day > per.last_out AND c.close > 0) END AS restock_day
  FROM per JOIN products p USING (product_id)
  WHERE p.is_active AND last_close > 0
),
scored AS (
  SELECT product_id, warehouse_id, restock_day, CAST(DATE '2026-06-30' - restock_day AS INTEGER) AS days_since,
    CAST((SELECT count(DISTINCT v.day) FROM valid v WHERE v.product_id = cand.product_id
       AND v.warehouse_id = cand.warehouse_id AND v.day >= cand.restock_day AND v.day < DATE '2026-06-30') AS INTEGER) AS sale_days
  FROM cand WHERE restock_day IS NOT NULL
)
SELECT * FROM scored WHERE days_since > 10 AND sale_days <= 0.3 * days_since
"""

MIN_SELLING_QTY_SQL = f"""
WITH {valid_lines_cte(lookback_days=120)},
pk AS (SELECT product_id, warehouse_id, pack_id, sum(nmv) AS nmv, min(buc) AS buc FROM valid GROUP BY ALL),
sk AS (SELECT product_id, warehouse_id, sum(nmv) AS sku_nmv FROM pk GROUP BY ALL),
mb AS (
  SELECT sk.product_id, sk.warehouse_id, sk.sku_nmv,
         min(pk.buc) FILTER (WHERE pk.nmv / sk.sku_nmv > 0.05) AS min_buc
  FROM sk JOIN pk USING (product_id, warehouse_id) WHERE sk.sku_nmv > 0 GROUP BY ALL
),
st AS (
  SELECT product_id, warehouse_id, arg_max_null(available, (observed_at, available)) AS stock
  FROM stock_close WHERE observed_at < {AS_OF_SQL} GROUP BY ALL
)
SELECT mb.product_id, mb.warehouse_id, mb.min_buc, st.stock,
       coalesce(st.stock > 0 AND st.stock < mb.min_buc, false) AS below_min_stock
FROM mb LEFT JOIN st USING (product_id, warehouse_id)
"""

_TURNOVER_LABEL_SQL = """CASE WHEN t IS NULL THEN 'No Sales' WHEN t <= 7 THEN 'Fast' WHEN t <= 14 THEN 'Normal'
       WHEN t <= 30 THEN 'Slow' ELSE 'Very Slow' END"""

WAREHOUSE_TURNOVER_SQL = f"""
WITH {valid_lines_cte(as_of="TIMESTAMP '2026-06-30 00:00:00'")}, {daily_close_cte()},
op AS (SELECT warehouse_id, day + 1 AS day, sum(close) AS opening FROM closes
       WHERE close IS NOT NULL AND day >= DATE '2026-05-31' AND day < DATE '2026-06-29' GROUP BY ALL),
un AS (SELECT warehouse_id, day, sum(units) AS units FROM valid WHERE day >= DATE '2026-06-01' GROUP BY ALL),
p AS (SELECT coalesce(op.warehouse_id, un.warehouse_id) AS warehouse_id, coalesce(op.day, un.day) AS day,
             op.opening, un.units
      FROM op FULL JOIN un ON op.warehouse_id = un.warehouse_id AND op.day = un.day),
agg AS (
  SELECT warehouse_id,
    sum(opening) FILTER (WHERE day = DATE '2026-06-29') AS opening,
    coalesce(sum(units) FILTER (WHERE day = DATE '2026-06-29'), 0) AS units,
    avg(opening) AS mean_open, coalesce(sum(units), 0) AS units_mtd,
    count(*) FILTER (WHERE units > 0) AS selling_days,
    count(*) FILTER (WHERE day = DATE '2026-06-29') AS present
  FROM p GROUP BY ALL
),
t AS (SELECT *, CASE WHEN units <> 0 THEN opening / units END AS t FROM agg WHERE present > 0)
SELECT warehouse_id, opening, units, t AS turnover, {_TURNOVER_LABEL_SQL} AS label, units_mtd,
       CASE WHEN units_mtd > 0 THEN mean_open / (units_mtd / selling_days) END AS mtd_turnover
FROM t
"""

BRAND_TURNOVER_SQL = f"""
WITH {valid_lines_cte(as_of="TIMESTAMP '2026-06-30 00:00:00'")}, {daily_close_cte()}, {costs_cte()},
op AS (
  SELECT c.product_id, c.warehouse_id, c.close AS opening, c.close * w.wac_p AS value
  FROM closes c LEFT JOIN ncosts w ON w.product_id = c.product_id AND w.from_at <= TIMESTAMP '2026-06-29 00:00:00'
       AND (w.to_at IS NULL OR TIMESTAMP '2026-06-29 00:00:00' < w.to_at)
  WHERE c.day = DATE '2026-06-28' AND c.close IS NOT NULL
),
un AS (SELECT product_id, warehouse_id, sum(units) AS units FROM valid WHERE day = DATE '2026-06-29' GROUP BY ALL),
p AS (SELECT coalesce(op.product_id, un.product_id) AS product_id, op.opening, op.value, un.units
      FROM op FULL JOIN un ON op.product_id = un.product_id AND op.warehouse_id = un.warehouse_id),
g AS (
  SELECT pr.cat, pr.brand, sum(value) AS stock_value, sum(opening) AS opening, coalesce(sum(units), 0) AS units
  FROM p LEFT JOIN products pr USING (product_id) GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (ORDER BY stock_value DESC NULLS LAST, cat ASC NULLS LAST, brand ASC NULLS LAST) AS rank,
             CASE WHEN units <> 0 THEN opening / units END AS t FROM g)
SELECT cat, brand, rank, stock_value, opening, units, t AS turnover, {_TURNOVER_LABEL_SQL} AS label
FROM r WHERE rank <= 50
"""
