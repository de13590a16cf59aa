"""Demand features per SKU row, warehouse and category.

All of them start from the validated sales fact.  "The N days before today"
means days ``[today - N, today)``; "the last N days" means the fact's own
lookback, which includes today's lines before ``as_of``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, percentiles
from ..functions.sqltext import AS_OF_SQL, valid_lines_cte
from ..sources import Tables
from .sales import valid_lines

SKU = ["product_id", "warehouse_id"]


def lines_before_today(order_lines, shop_orders, *, as_of: _dt.datetime, days: int, **kw) -> DataFrame:
    """Valid lines on the ``days`` days before ``date(as_of)`` (today excluded)."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days, **kw)
    return f.filter(F.col("day") < day_lit(as_of))


def unique_packs(packs: DataFrame) -> DataFrame:
    """One row per pack (rows equal in ``pack_id`` are copies)."""
    return packs.dropDuplicates(["pack_id"])


def abc_classes(order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 90,
                cuts: tuple[float, float] = (0.30, 0.75)) -> DataFrame:
    """Pareto class per SKU row by its share of the warehouse's orders.

    The cumulative window partitions by warehouse and holds one row per SKU
    row of it (the catalog size), never sales lines.
    """
    f = lines_before_today(order_lines, shop_orders, as_of=as_of, days=days)
    per = f.groupBy(*SKU).agg(F.countDistinct("order_id").alias("orders")).filter(F.col("orders") > 0)
    w = Window.partitionBy("warehouse_id").orderBy(F.col("orders").desc(), F.col("product_id").asc())
    run = F.sum("orders").over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("orders").over(Window.partitionBy("warehouse_id"))
    per = per.withColumn("cum_share", run / total)
    cls = F.when(F.col("cum_share") <= cuts[0], "A").when(F.col("cum_share") <= cuts[1], "B").otherwise("C")
    return per.select(*SKU, F.col("orders").cast("bigint"), "cum_share", cls.alias("class"))


def top_pack(order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """The pack with the most orders per SKU row, ties to the smaller pack."""
    f = lines_before_today(order_lines, shop_orders, as_of=as_of, days=days)
    per = f.groupBy(*SKU, "pack_id").agg(F.countDistinct("order_id").alias("orders"), F.min("buc").alias("buc"))
    best = per.groupBy(*SKU).agg(
        F.max_by(F.struct("pack_id", "buc", "orders"), F.struct(F.col("orders"), -F.col("pack_id"))).alias("b")
    )
    return best.select(*SKU, "b.pack_id", "b.buc", F.col("b.orders").cast("bigint").alias("orders"))


def ticket_stats(order_lines, shop_orders, packs, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 90,
                 truck_kg: float = 1800.0) -> DataFrame:
    """Typical order value and weight per warehouse and orders per truck."""
    f = lines_before_today(order_lines, shop_orders, as_of=as_of, days=days)
    w = unique_packs(packs).select("pack_id", "weight_g")
    f = f.join(w, "pack_id", "left")
    kg = F.col("item_count") * F.coalesce(F.col("weight_g"), F.lit(0.0)) / 1000.0
    orders = f.groupBy("warehouse_id", "order_id").agg(F.sum("nmv").alias("value"), F.sum(kg).alias("kg"))
    agg = orders.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("value").alias("mean_value"),
        F.percentile("value", 0.5).alias("median_value"),
        F.avg("kg").alias("mean_weight_kg"),
    )
    per_truck = F.when(F.col("mean_weight_kg") != 0, F.floor(F.lit(truck_kg) / F.col("mean_weight_kg")))
    return agg.select("warehouse_id", F.col("orders").cast("bigint"), "mean_value", "median_value",
                      "mean_weight_kg", per_truck.cast("bigint").alias("orders_per_truck"))


def value_to_weight(order_lines, shop_orders, packs, products, warehouses, *,
                    as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Revenue per kilogram per SKU row against its region and category."""
    f = lines_before_today(order_lines, shop_orders, as_of=as_of, days=days)
    w = unique_packs(packs).filter(F.col("weight_g") > 0).select("pack_id", "weight_g")
    f = f.join(w, "pack_id").withColumn("kg", F.col("item_count") * F.col("weight_g") / 1000.0)
    sku = f.groupBy(*SKU).agg(F.sum("nmv").alias("nmv"), F.sum("kg").alias("kg")).filter(F.col("kg") > 0)
    sku = sku.join(warehouses.select("warehouse_id", "region"), "warehouse_id", "left").join(
        products.select("product_id", "cat"), "product_id", "left"
    )
    reg = sku.groupBy("region", "cat").agg(
        (F.sum("nmv") / F.sum("kg")).alias("region_nmv_per_kg")
    )
    j = sku.join(reg, [sku.region.eqNullSafe(reg.region), sku.cat.eqNullSafe(reg.cat)], "left")
    v = F.col("nmv") / F.col("kg")
    return j.select(*SKU, v.alias("nmv_per_kg"), "region_nmv_per_kg",
                    div(v, F.col("region_nmv_per_kg")).alias("ratio"))


def _repeat_orders(f: DataFrame, keys: list[str], size_col: str) -> DataFrame:
    """Order sizes per ``keys`` and order, restricted to retailers with at
    least two distinct orders of the key."""
    orders = f.groupBy(*keys, "retailer_id", "order_id").agg(F.sum(size_col).alias("size"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys, "retailer_id"))
    return orders.withColumn("_n", n).filter(F.col("_n") >= 2)


def normal_refill(order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                  days: int = FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Mean and deviation of repeat buyers' order sizes per SKU row."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days)
    r = _repeat_orders(f, SKU, "units")
    return r.groupBy(*SKU).agg(
        F.avg("size").alias("normal_refill"),
        F.stddev_samp("size").alias("refill_stddev"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_size_percentiles(order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                           days: int = FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Repeat buyers' order-size percentiles per cohort and product and three
    cart-rule layers above p95."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(
        F.col("cohort_id").isNotNull()
    )
    keys = ["cohort_id", "product_id"]
    r = _repeat_orders(f, keys, "item_count")
    agg = r.groupBy(*keys).agg(
        percentiles(F.col("size").cast("double"), [0.25, 0.5, 0.75, 0.95]).alias("_p"),
        F.stddev_pop("size").alias("sigma"),
    )
    p95, s = F.col("_p")[3], F.greatest(F.col("sigma"), F.lit(1.0))
    return agg.select(
        *keys, F.col("_p")[0].alias("p25"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p75"),
        p95.alias("p95"), (p95 + s).alias("layer_1"), (p95 + 2 * s).alias("layer_2"), (p95 + 3 * s).alias("layer_3"),
    )


def intraday_share(order_lines, shop_orders, products, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   days: int = FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Typical share of a day's units and retailer-hours sold before the current
    hour and in the last hour, per warehouse and category."""
    h = as_of.hour
    f = lines_before_today(order_lines, shop_orders, as_of=as_of, days=days)
    f = f.join(products.select("product_id", "cat"), "product_id").withColumn("hr", F.hour("created_at"))
    keys = ["warehouse_id", "cat", "day"]
    before, last = F.col("hr") < h, F.col("hr") == h - 1
    rh = F.struct("retailer_id", "hr")
    per_day = f.groupBy(*keys).agg(
        F.sum("units").alias("U"),
        F.coalesce(F.sum(F.when(before, F.col("units"))), F.lit(0)).alias("U_b"),
        F.coalesce(F.sum(F.when(last, F.col("units"))), F.lit(0)).alias("U_l"),
        F.countDistinct(rh).alias("R"),
        F.countDistinct(F.when(before, rh)).alias("R_b"),
        F.countDistinct(F.when(last, rh)).alias("R_l"),
    ).filter(F.col("U") != 0)
    return per_day.groupBy("warehouse_id", "cat").agg(
        F.avg(F.col("U_b") / F.col("U")).alias("uth_unit_share"),
        F.avg(F.col("U_l") / F.col("U")).alias("last_hour_unit_share"),
        F.avg(div(F.col("R_b"), F.col("R"))).alias("uth_rh_share"),
        F.avg(div(F.col("R_l"), F.col("R"))).alias("last_hour_rh_share"),
        F.count(F.lit(1)).alias("days"),
    )


def quarter_factor(order_lines, shop_orders, products, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   years: int = 3, clamp: tuple[float, float] = (0.9, 1.1)) -> DataFrame:
    """Seasonal factor per category from quarterly revenue shares.

    Uses the ``years`` full calendar years before ``as_of``'s year that the
    sales history covers completely (it has lines in all four quarters); each
    year weighs twice the one before.  The factor is the weighted share of
    ``as_of``'s quarter over the second-largest weighted share, clamped.
    """
    y1 = as_of.year - years
    start, end = _dt.datetime(y1, 1, 1), _dt.datetime(as_of.year, 1, 1)
    f = valid_lines(order_lines, shop_orders, as_of=None, lookback_days=None, start=start, end=end)
    f = f.withColumn("year", F.year("day")).withColumn("q", F.quarter("day"))
    covered = f.groupBy("year").agg(F.countDistinct("q").alias("_nq")).filter(F.col("_nq") == 4).select("year")
    f = f.join(covered, "year", "left_semi").join(products.select("product_id", "cat"), "product_id")
    cy = f.groupBy("cat", "year").agg(
        *[F.coalesce(F.sum(F.when(F.col("q") == q, F.col("nmv"))), F.lit(0.0)).alias(f"q{q}") for q in range(1, 5)],
        F.sum("nmv").alias("total"),
    ).filter(F.col("total") != 0)
    rank = F.dense_rank().over(Window.partitionBy("cat").orderBy("year"))
    cy = cy.withColumn("wt", F.pow(F.lit(2.0), rank - 1))
    ws = cy.groupBy("cat").agg(
        *[(F.sum(F.col("wt") * F.col(f"q{q}") / F.col("total")) / F.sum("wt")).alias(f"s{q}") for q in range(1, 5)]
    )
    qn = (as_of.month - 1) // 3 + 1
    shares = F.array(*[F.col(f"s{q}") for q in range(1, 5)])
    second = F.sort_array(shares, asc=False)[1]
    factor = F.least(F.greatest(div(F.col(f"s{qn}"), second), F.lit(clamp[0])), F.lit(clamp[1]))
    return ws.select("cat", F.lit(qn).alias("quarter"), factor.alias("factor"))


def retailer_home_warehouse(order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                            days: int = 365) -> DataFrame:
    """The warehouses that served each retailer on its last order day."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days)
    per = f.groupBy("retailer_id", "warehouse_id").agg(F.max("day").alias("_wlast"))
    last = F.max("_wlast").over(Window.partitionBy("retailer_id"))
    return per.withColumn("last_day", last).filter(F.col("_wlast") == F.col("last_day")).select(
        "retailer_id", "warehouse_id", "last_day"
    )


# ---------------------------------------------------------------- entry points


def run_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return abc_classes(t.order_lines, t.shop_orders)


def run_top_pack(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_pack(t.order_lines, t.shop_orders)


def run_ticket_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ticket_stats(t.order_lines, t.shop_orders, t.packs)


def run_value_to_weight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return value_to_weight(t.order_lines, t.shop_orders, t.packs, t.products, t.warehouses)


def run_normal_refill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return normal_refill(t.order_lines, t.shop_orders)


def run_order_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_size_percentiles(t.order_lines, t.shop_orders)


def run_intraday_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return intraday_share(t.order_lines, t.shop_orders, t.products)


def run_quarter_factor(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quarter_factor(t.order_lines, t.shop_orders, t.products)


def run_retailer_home_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retailer_home_warehouse(t.order_lines, t.shop_orders)


# ---------------------------------------------------------------- plain SQL

_BEFORE_TODAY = "l.created_at < TIMESTAMP '2026-06-30 00:00:00'"

ABC_CLASSES_SQL = f"""
WITH {valid_lines_cte(lookback_days=90, extra_where=_BEFORE_TODAY)},
per AS (SELECT product_id, warehouse_id, count(DISTINCT order_id) AS orders FROM valid GROUP BY ALL),
c AS (SELECT *, sum(orders) OVER (PARTITION BY warehouse_id ORDER BY orders DESC, product_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                / sum(orders) OVER (PARTITION BY warehouse_id) AS cum_share FROM per)
SELECT product_id, warehouse_id, orders, cum_share,
       CASE WHEN cum_share <= 0.30 THEN 'A' WHEN cum_share <= 0.75 THEN 'B' ELSE 'C' END AS class
FROM c
"""

TOP_PACK_SQL = f"""
WITH {valid_lines_cte(lookback_days=90, extra_where=_BEFORE_TODAY)},
per AS (SELECT product_id, warehouse_id, pack_id, min(buc) AS buc, count(DISTINCT order_id) AS orders
        FROM valid GROUP BY ALL)
SELECT product_id, warehouse_id, pack_id, buc, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY orders DESC, pack_id) AS rn FROM per)
WHERE rn = 1
"""

TICKET_STATS_SQL = f"""
WITH {valid_lines_cte(lookback_days=90, extra_where=_BEFORE_TODAY)},
pk AS (SELECT DISTINCT ON (pack_id) pack_id, weight_g FROM packs),
o AS (SELECT v.warehouse_id, v.order_id, sum(v.nmv) AS value,
             sum(v.item_count * coalesce(pk.weight_g, 0) / 1000.0) AS kg
      FROM valid v LEFT JOIN pk USING (pack_id) GROUP BY ALL)
SELECT warehouse_id, count(*) AS orders, avg(value) AS mean_value, quantile_cont(value, 0.5) AS median_value,
       avg(kg) AS mean_weight_kg, CASE WHEN avg(kg) <> 0 THEN floor(1800 / avg(kg)) END AS orders_per_truck
FROM o GROUP BY ALL
"""

VALUE_TO_WEIGHT_SQL = f"""
WITH {valid_lines_cte(lookback_days=30, extra_where=_BEFORE_TODAY)},
pk AS (SELECT DISTINCT ON (pack_id) pack_id, weight_g FROM packs),
l AS (SELECT v.*, v.item_count * pk.weight_g / 1000.0 AS kg FROM valid v JOIN pk USING (pack_id) WHERE pk.weight_g > 0),
s AS (SELECT l.product_id, l.warehouse_id, w.region, p.cat, sum(nmv) AS nmv, sum(kg) AS kg
      FROM l LEFT JOIN warehouses w USING (warehouse_id) LEFT JOIN products p USING (product_id) GROUP BY ALL),
r AS (SELECT region, cat, sum(nmv) / sum(kg) AS region_nmv_per_kg FROM s WHERE kg > 0 GROUP BY ALL)
SELECT s.product_id, s.warehouse_id, s.nmv / s.kg AS nmv_per_kg, r.region_nmv_per_kg,
       (s.nmv / s.kg) / r.region_nmv_per_kg AS ratio
FROM s LEFT JOIN r ON s.region IS NOT DISTINCT FROM r.region AND s.cat IS NOT DISTINCT FROM r.cat
WHERE s.kg > 0
"""

NORMAL_REFILL_SQL = f"""
WITH {valid_lines_cte(lookback_days=120)},
o AS (SELECT product_id, warehouse_id, retailer_id, order_id, sum(units) AS size FROM valid GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY product_id, warehouse_id, retailer_id) AS n FROM o)
SELECT product_id, warehouse_id, avg(size) AS normal_refill, stddev_samp(size) AS refill_stddev, count(*) AS orders
FROM r WHERE n >= 2 GROUP BY ALL
"""

ORDER_SIZE_PERCENTILES_SQL = f"""
WITH {valid_lines_cte(lookback_days=120, extra_where="l.cohort_id IS NOT NULL")},
o AS (SELECT cohort_id, product_id, retailer_id, order_id, sum(item_count) AS size FROM valid GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY cohort_id, product_id, retailer_id) AS n FROM o),
a AS (SELECT cohort_id, product_id, quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50,
             quantile_cont(size, 0.75) AS p75, quantile_cont(size, 0.95) AS p95, stddev_pop(size) AS sigma
      FROM r WHERE n >= 2 GROUP BY ALL)
SELECT cohort_id, product_id, p25, p50, p75, p95, p95 + greatest(sigma, 1) AS layer_1,
       p95 + 2 * greatest(sigma, 1) AS layer_2, p95 + 3 * greatest(sigma, 1) AS layer_3
FROM a
"""

INTRADAY_SHARE_SQL = f"""
WITH {valid_lines_cte(lookback_days=120, extra_where=_BEFORE_TODAY)},
l AS (SELECT v.*, p.cat, hour(v.created_at) AS hr FROM valid v JOIN products p USING (product_id)),
d AS (SELECT warehouse_id, cat, day, sum(units) AS U,
             coalesce(sum(units) FILTER (WHERE hr < 15), 0) AS U_b, coalesce(sum(units) FILTER (WHERE hr = 14), 0) AS U_l,
             count(DISTINCT (retailer_id, hr)) AS R,
             count(DISTINCT (retailer_id, hr)) FILTER (WHERE hr < 15) AS R_b,
             count(DISTINCT (retailer_id, hr)) FILTER (WHERE hr = 14) AS R_l
      FROM l GROUP BY ALL)
SELECT warehouse_id, cat, avg(U_b / U) AS uth_unit_share, avg(U_l / U) AS last_hour_unit_share,
       avg(R_b / R) AS uth_rh_share, avg(R_l / R) AS last_hour_rh_share, count(*) AS days
FROM d WHERE U <> 0 GROUP BY ALL
"""

RETAILER_HOME_WAREHOUSE_SQL = f"""
WITH {valid_lines_cte(lookback_days=365)},
per AS (SELECT retailer_id, warehouse_id, max(day) AS wlast FROM valid GROUP BY ALL)
SELECT retailer_id, warehouse_id, wlast AS last_day FROM (
  SELECT *, max(wlast) OVER (PARTITION BY retailer_id) AS m FROM per) WHERE wlast = m
"""
