"""How today's prices and discounts work out while the day is still running."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, percentiles, ts
from ..functions.sqltext import AS_OF_SQL, daily_close_cte, valid_lines_cte
from ..sources import Tables
from .demand import INTRADAY_SHARE_SQL, intraday_share
from .discount_runs import quantity_tier_results
from .dispatch import dispatch_routes, route_buyers
from .sales import valid_lines
from .stock import SKU, daily_close, daily_units, sales_stock_panel_from

SETTLED_DAYS = 7          # the newest days are left out of the benchmark
TYPICAL_SHARE = 0.5       # of a day's units sold by now, where none is known


def unit_benchmark(order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame, *,
                   as_of: _dt.datetime, share: float = 0.8) -> DataFrame:
    """(product_id, warehouse_id, p80): a good day's units of each SKU row, from the
    days it was in stock."""
    today = as_date(as_of)
    first = today - _dt.timedelta(days=FEATURE_LOOKBACK_DAYS)
    panel = sales_stock_panel_from(
        daily_units(order_lines, shop_orders, as_of=as_of, lo=first, hi=today), daily_close(stock_close, lo_day=first, hi_day=today))
    settled = panel.filter(F.col("in_stock") & (F.col("day") < day_lit(today - _dt.timedelta(days=SETTLED_DAYS))))
    return settled.groupBy(*SKU).agg(percentiles("units", [share])[0].alias("p80"))


def offered_discounts(discounts: DataFrame, retailers: DataFrame, product_settings: DataFrame, *, as_of: _dt.datetime) -> DataFrame:
    """Mean percentage of the SKU discounts started today, per SKU row, over the
    retailers that this warehouse delivers the product to."""
    today = _dt.datetime.combine(as_date(as_of), _dt.time())
    started = discounts.filter((F.col("start_at") >= ts(today)) & (F.col("start_at") < ts(as_of)) & F.col("percent").isNotNull())
    offers = started.select("product_id", "percent", F.explode("retailer_ids").alias("retailer_id")).distinct()
    reached = route_buyers(offers, retailers, dispatch_routes(product_settings)).filter("warehouse_id is not null")
    return reached.select(*SKU, "percent", "retailer_id").distinct().groupBy(*SKU).agg(F.avg("percent").alias("offered"))


def today_effectiveness(price_actions: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame,
                        products: DataFrame, discounts: DataFrame, retailers: DataFrame, product_settings: DataFrame, *,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Units so far against a target that follows the category's pace, beside the
    prices and discounts of the day, for every SKU row with a benchmark.

    A slow day for the whole category is no fault of one price: the good day's
    units are scaled by what the category has sold by now over what it should have.
    """
    today = as_date(as_of)
    midnight = _dt.datetime.combine(today, _dt.time())
    p80 = unit_benchmark(order_lines, shop_orders, stock_close, as_of=as_of)
    cats = products.select("product_id", "cat").dropDuplicates(["product_id"])
    lines = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=1)
    now = F.col("day") == day_lit(today)
    given = F.when(now & (F.col("sku_discount") > 0) & (F.col("nmv") > 0), 100 * F.col("sku_discount") * F.col("item_count") / F.col("nmv"))
    sold = lines.groupBy(*SKU).agg(
        F.coalesce(F.sum(F.when(now, F.col("units"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(~now, F.col("units"))), F.lit(0)).alias("units_before"), F.avg(given).alias("realised"))
    rows = p80.join(cats, "product_id")
    share = intraday_share(order_lines, shop_orders, products, as_of=as_of).select("warehouse_id", "cat", "uth_unit_share")
    due = rows.groupBy("warehouse_id", "cat").agg(F.sum("p80").alias("due")).join(share, ["warehouse_id", "cat"], "left").select(
        "warehouse_id", "cat", (F.col("due") * F.coalesce("uth_unit_share", F.lit(TYPICAL_SHARE))).alias("due"))
    pace = due.join(sold.join(cats, "product_id").groupBy("warehouse_id", "cat").agg(F.sum("units").alias("done")), ["warehouse_id", "cat"], "left").select(
        "warehouse_id", "cat", F.coalesce(div(F.coalesce("done", F.lit(0)), F.col("due")), F.lit(1.0)).alias("category_achievement"))
    acts = price_actions.filter((F.col("created_at") >= ts(midnight)) & (F.col("created_at") < ts(as_of)))
    at = F.struct("created_at", "new_price")
    prices = acts.groupBy(*SKU).agg(F.min_by("new_price", at).alias("start_price"), F.max_by("new_price", at).alias("last_price"))
    offered = offered_discounts(discounts, retailers, product_settings, as_of=as_of)
    units = F.coalesce("units", F.lit(0))
    rows = (rows.join(sold, SKU, "left").join(pace, ["warehouse_id", "cat"]).join(prices, SKU, "left").join(offered, SKU, "left")
            .withColumn("target", F.col("p80") * F.col("category_achievement")).withColumn("achievement", div(units, F.col("target"))))
    return rows.select(
        *SKU, units.cast("bigint").alias("units"), "category_achievement", "target", "achievement",
        (F.col("achievement") - div(F.coalesce("units_before", F.lit(0)), F.col("p80"))).alias("change"), "start_price", "last_price",
        F.coalesce("offered", F.lit(0.0)).alias("offered"), F.coalesce("realised", F.lit(0.0)).alias("realised"))


def todays_tiers(discounts: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, *,
                 as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quantity, offered and realised percentage of each tier of the quantity
    discounts that started today."""
    today = _dt.datetime.combine(as_date(as_of), _dt.time())
    key = ["discount_id", "product_id", "warehouse_id", "pack_id"]
    starts = discounts.groupBy(*key).agg(F.min("start_at").alias("start_at")).filter(F.col("start_at") >= ts(today))
    results = quantity_tier_results(discounts, order_lines, shop_orders, as_of=as_of).filter("tier > 0").join(starts, key, "left_semi")
    return results.select(*key, "tier", "quantity", F.col("percent").alias("offered"), "units",
                          (100 * div(F.col("discount_value"), F.col("nmv"))).alias("realised"))


def run_today_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return today_effectiveness(t.price_actions, t.order_lines, t.shop_orders, t.stock_close, t.products, t.discounts,
                               t.retailers, t.product_settings)


def run_todays_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return todays_tiers(t.discounts, t.order_lines, t.shop_orders)


TODAY_EFFECTIVENESS_SQL = f"""
WITH {valid_lines_cte(lookback_days=120)}, {daily_close_cte()},
c AS (SELECT *, lag(close) OVER (PARTITION BY product_id, warehouse_id ORDER BY day) AS opening FROM closes
      WHERE day >= DATE '2026-06-30' - 120 AND day < DATE '2026-06-30'),
u AS (SELECT product_id, warehouse_id, day, sum(units) AS units FROM valid GROUP BY ALL),
p AS (SELECT product_id, warehouse_id, quantile_cont(CAST(coalesce(units, 0) AS DOUBLE), 0.8) AS p80
      FROM c LEFT JOIN u USING (product_id, warehouse_id, day) WHERE close > 0 AND opening > 0 AND day < DATE '2026-06-30' - 7 GROUP BY ALL),
r AS (SELECT p.*, cat FROM p JOIN products USING (product_id)),
share AS ({INTRADAY_SHARE_SQL}),
due AS (SELECT warehouse_id, cat, sum(p80 * coalesce(uth_unit_share, 0.5)) AS due FROM r LEFT JOIN share USING (warehouse_id, cat) GROUP BY ALL),
done AS (SELECT warehouse_id, cat, sum(units) AS done FROM u JOIN products USING (product_id) WHERE day = DATE '2026-06-30' GROUP BY ALL),
pace AS (SELECT warehouse_id, cat, CASE WHEN due = 0 THEN 1 ELSE coalesce(done, 0) / due END AS category_achievement
         FROM due LEFT JOIN done USING (warehouse_id, cat)),
a AS (SELECT product_id, warehouse_id, arg_min(new_price, (created_at, new_price)) AS start_price,
             arg_max(new_price, (created_at, new_price)) AS last_price
      FROM price_actions WHERE CAST(created_at AS DATE) = DATE '2026-06-30' AND created_at < {AS_OF_SQL} GROUP BY ALL),
d AS (SELECT DISTINCT product_id, percent, unnest(retailer_ids) AS retailer_id FROM discounts
      WHERE CAST(start_at AS DATE) = DATE '2026-06-30' AND start_at < {AS_OF_SQL} AND percent IS NOT NULL),
way AS (SELECT DISTINCT product_id, x.district_id AS district_id, x.warehouse_id AS warehouse_id
        FROM (SELECT product_id, unnest(dispatch) AS x FROM product_settings)),
o AS (SELECT product_id, warehouse_id, avg(percent) AS offered FROM (
        SELECT DISTINCT d.product_id, way.warehouse_id, percent, retailer_id FROM d JOIN retailers USING (retailer_id)
        JOIN way ON way.product_id = d.product_id AND way.district_id = retailers.district_id) GROUP BY ALL),
g AS (SELECT product_id, warehouse_id, avg(100 * sku_discount * item_count / nmv) AS realised FROM valid
      WHERE day = DATE '2026-06-30' AND sku_discount > 0 AND nmv > 0 GROUP BY ALL),
t AS (SELECT r.*, coalesce(n.units, 0) AS units, coalesce(y.units, 0) AS before, category_achievement, p80 * category_achievement AS target
      FROM r JOIN pace USING (warehouse_id, cat)
      LEFT JOIN u n ON n.product_id = r.product_id AND n.warehouse_id = r.warehouse_id AND n.day = DATE '2026-06-30'
      LEFT JOIN u y ON y.product_id = r.product_id AND y.warehouse_id = r.warehouse_id AND y.day = DATE '2026-06-29')
SELECT product_id, warehouse_id, units, category_achievement, target, units / nullif(target, 0) AS achievement,
       units / nullif(target, 0) - before / nullif(p80, 0) AS change, start_price, last_price,
       coalesce(offered, 0) AS offered, coalesce(realised, 0) AS realised
FROM t LEFT JOIN a USING (product_id, warehouse_id) LEFT JOIN o USING (product_id, warehouse_id) LEFT JOIN g USING (product_id, warehouse_id)
"""
