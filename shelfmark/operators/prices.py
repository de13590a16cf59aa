"""Current list prices, cart rules, sellable packs, targets and launch prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, DEFAULT_TARGET_MARGIN
from ..functions import as_date, day_lit, div, quarter_round, ts
from ..functions.sqltext import AS_OF_SQL, costs_cte, valid_lines_cte
from ..sources import Tables
from .costs import cost_as_of
from .demand import unique_packs
from .sales import valid_lines
from .stock import latest_stock

SKU = ["product_id", "warehouse_id"]


def live_packs(packs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Packs not deleted at ``as_of``."""
    return unique_packs(packs).filter(F.col("deleted_at").isNull() | (F.col("deleted_at") > ts(as_of)))


def current_prices(price_lists: DataFrame, packs: DataFrame) -> DataFrame:
    """Basic-unit list price per cohort and product: the mean of the customised
    rows if any, else of all positive rows."""
    pl = price_lists.filter(F.col("price") > 0).join(
        unique_packs(packs).select("pack_id", "buc"), "pack_id"
    ).withColumn("unit", F.col("price") / F.col("buc"))
    agg = pl.groupBy("cohort_id", "product_id").agg(
        F.avg(F.when(F.col("is_customized"), F.col("unit"))).alias("_c"),
        F.avg("unit").alias("_all"),
        F.max(F.col("is_customized").cast("int")).alias("_any"),
    )
    customised = F.coalesce(F.col("_any") == 1, F.lit(False))
    return agg.select(
        "cohort_id", "product_id",
        F.when(customised, F.col("_c")).otherwise(F.col("_all")).alias("unit_price"),
        customised.alias("customised"),
    )


def current_cart_rules(price_lists: DataFrame, packs: DataFrame) -> DataFrame:
    """Cart rule per cohort and product: the basic unit's, else the smallest over
    the product's packs."""
    pl = price_lists.join(unique_packs(packs).select("pack_id", "is_basic_unit"), "pack_id")
    agg = pl.groupBy("cohort_id", "product_id").agg(
        F.min(F.when(F.col("is_basic_unit"), F.col("cart_rule"))).alias("_basic"),
        F.min("cart_rule").alias("_any"),
    )
    return agg.select(
        "cohort_id", "product_id",
        F.coalesce("_basic", "_any").alias("cart_rule"),
        F.col("_basic").isNotNull().alias("from_basic"),
    ).filter(F.col("cart_rule").isNotNull())


def sellable_packs(packs, order_lines, shop_orders, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   days: int = 60) -> DataFrame:
    """Undeleted packs; of a product's single-unit packs keep, per
    ``is_basic_unit`` value, only the revenue leader of the last ``days``."""
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days + 1).filter(
        F.col("created_at") >= ts(as_of - _dt.timedelta(days=days))
    )
    nmv = f.groupBy("pack_id").agg(F.sum("nmv").alias("nmv_60d"))
    p = live_packs(packs, as_of=as_of).join(nmv, "pack_id", "left").withColumn(
        "nmv_60d", F.coalesce(F.col("nmv_60d"), F.lit(0.0))
    )
    w = Window.partitionBy("product_id", "is_basic_unit", F.col("buc") == 1).orderBy(
        F.col("nmv_60d").desc(), F.col("pack_id").asc()
    )
    p = p.withColumn("_rn", F.row_number().over(w))
    return p.filter((F.col("buc") != 1) | (F.col("_rn") == 1)).select(
        "product_id", "pack_id", "buc", "is_basic_unit", "nmv_60d"
    )


def target_margins(targets: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """This month's brand-category targets (the latest month on or before it),
    with the revenue-weighted category target of the region."""
    first = as_date(as_of).replace(day=1)
    t = targets.distinct().filter(F.col("day") <= day_lit(first))
    month = t.agg(F.max("day").alias("month"))
    t = t.join(F.broadcast(month), F.col("day") == F.col("month"))
    w = Window.partitionBy("region", "cat")
    has = F.col("margin").isNotNull()
    num = F.sum(F.when(has, F.col("margin") * F.col("nmv"))).over(w)
    den = F.sum(F.when(has, F.col("nmv"))).over(w)
    return t.select("region", "brand", "cat", "month", F.col("margin").alias("brand_margin"),
                    div(num, den).alias("cat_margin"))


def target_margin_for(targets: DataFrame, *, as_of: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Brand-level and category-level target margins of ``as_of``'s month:
    ``(region, brand, cat, tm)`` and ``(region, cat, cat_tm)``.

    Both are sent whole to the rows they are joined with: they hold one row for each
    brand or category of a region, and few such keys hold most rows."""
    first = as_date(as_of).replace(day=1)
    t = targets.distinct().filter(F.col("day") == day_lit(first))
    brand = t.filter(F.col("margin").isNotNull()).groupBy("region", "brand", "cat").agg(
        F.first("margin").alias("tm")
    )
    has = F.col("margin").isNotNull()
    cat = t.groupBy("region", "cat").agg(
        div(F.sum(F.when(has, F.col("margin") * F.col("nmv"))), F.sum(F.when(has, F.col("nmv")))).alias("cat_tm")
    )
    return F.broadcast(brand), F.broadcast(cat)


def launch_prices(stock_close, price_lists, packs, products, costs, targets, warehouses, *,
                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stocked packs that are unpriced, priced at 0 or hidden in their cohort get
    ``q(wac * buc / (1 - tm))``."""
    stocked = latest_stock(stock_close, as_of=as_of).filter(F.col("stock") > 0)
    wh = warehouses.select("warehouse_id", "cohort_id", "region")
    rows = stocked.join(wh, "warehouse_id").select("product_id", "cohort_id", "region").distinct()
    rows = rows.join(live_packs(packs, as_of=as_of).select("product_id", "pack_id", "buc"), "product_id")
    pl = price_lists.select("cohort_id", "pack_id", "price", "is_visible")
    rows = rows.join(pl, ["cohort_id", "pack_id"], "left").filter(
        F.col("price").isNull() | (F.col("price") <= 0) | ~F.coalesce(F.col("is_visible"), F.lit(True))
    )
    wac = cost_as_of(costs, as_of=as_of).select("product_id", F.col("wac_p").alias("wac"))
    rows = rows.join(wac, "product_id").filter(F.col("wac") > 0)
    rows = rows.join(products.select("product_id", "brand", "cat"), "product_id", "left")
    brand, cat = target_margin_for(targets, as_of=as_of)
    rows = rows.join(brand, ["region", "brand", "cat"], "left").join(cat, ["region", "cat"], "left")
    tm = F.coalesce(F.col("tm"), F.col("cat_tm"), F.lit(DEFAULT_TARGET_MARGIN))
    rows = rows.withColumn("tm", tm)
    return rows.select(
        "cohort_id", "pack_id", "product_id", "wac", "tm",
        quarter_round(F.col("wac") * F.col("buc") / (1 - F.col("tm"))).alias("price"),
    ).dropDuplicates(["cohort_id", "pack_id"])


def under_target_repricing(order_lines, shop_orders, costs, price_actions, *,
                           as_of: _dt.datetime = DEFAULT_AS_OF, target: float = 0.06) -> DataFrame:
    """SKU rows selling today below the target margin and not yet repriced today
    go to the target-margin price."""
    today = as_date(as_of)
    f = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=0)
    agg = f.groupBy(*SKU).agg(F.sum("units").alias("units"), F.sum("nmv").alias("nmv"))
    wac = cost_as_of(costs, as_of=as_of).select("product_id", F.col("wac_p").alias("wac"))
    j = agg.join(wac, "product_id").withColumn(
        "margin", div(F.col("nmv") - F.col("units") * F.col("wac"), F.col("nmv"))
    )
    j = j.filter((F.col("nmv") > 0) & (F.col("wac") > 0) & (F.col("margin") < target))
    acted = price_actions.filter(
        (F.to_date("created_at") == day_lit(today)) & (F.col("created_at") < ts(as_of))
    ).select(*SKU)
    j = j.join(acted, SKU, "left_anti")
    return j.select(*SKU, "units", "nmv", "wac", "margin",
                    quarter_round(F.col("wac") / (1 - target)).alias("new_price"))


# ---------------------------------------------------------------- entry points


def run_current_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return current_prices(t.price_lists, t.packs)


def run_current_cart_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return current_cart_rules(t.price_lists, t.packs)


def run_sellable_packs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sellable_packs(t.packs, t.order_lines, t.shop_orders)


def run_target_margins(spark: SparkSession, root: str) -> DataFrame:
    return target_margins(Tables(spark, root).targets)


def run_launch_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return launch_prices(t.stock_close, t.price_lists, t.packs, t.products, t.costs, t.targets, t.warehouses)


def run_under_target_repricing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return under_target_repricing(t.order_lines, t.shop_orders, t.costs, t.price_actions)


# ---------------------------------------------------------------- plain SQL

_PACKS = "pk AS (SELECT DISTINCT ON (pack_id) * FROM packs)"

CURRENT_PRICES_SQL = f"""
WITH {_PACKS},
pl AS (SELECT l.cohort_id, l.product_id, l.is_customized, l.price / pk.buc AS unit
       FROM price_lists l JOIN pk USING (pack_id) WHERE l.price > 0),
a AS (SELECT cohort_id, product_id, avg(unit) FILTER (WHERE is_customized) AS c, avg(unit) AS a,
             coalesce(bool_or(is_customized), false) AS customised FROM pl GROUP BY ALL)
SELECT cohort_id, product_id, CASE WHEN customised THEN c ELSE a END AS unit_price, customised FROM a
"""

CURRENT_CART_RULES_SQL = f"""
WITH {_PACKS},
a AS (SELECT l.cohort_id, l.product_id, min(l.cart_rule) FILTER (WHERE pk.is_basic_unit) AS b, min(l.cart_rule) AS m
      FROM price_lists l JOIN pk USING (pack_id) GROUP BY ALL)
SELECT cohort_id, product_id, coalesce(b, m) AS cart_rule, b IS NOT NULL AS from_basic FROM a
WHERE coalesce(b, m) IS NOT NULL
"""

SELLABLE_PACKS_SQL = f"""
WITH {valid_lines_cte(lookback_days=61, extra_where="l.created_at >= TIMESTAMP '2026-05-01 15:00:00'")}, {_PACKS},
n AS (SELECT pack_id, sum(nmv) AS nmv_60d FROM valid GROUP BY ALL),
p AS (SELECT pk.product_id, pk.pack_id, pk.buc, pk.is_basic_unit, coalesce(n.nmv_60d, 0) AS nmv_60d
      FROM pk LEFT JOIN n USING (pack_id) WHERE pk.deleted_at IS NULL OR pk.deleted_at > {AS_OF_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, is_basic_unit, buc = 1 ORDER BY nmv_60d DESC, pack_id) AS rn FROM p)
SELECT product_id, pack_id, buc, is_basic_unit, nmv_60d FROM r WHERE buc <> 1 OR rn = 1
"""

TARGET_MARGINS_SQL = """
WITH t AS (SELECT DISTINCT * FROM targets WHERE day <= DATE '2026-06-01'),
m AS (SELECT * FROM t WHERE day = (SELECT max(day) FROM t))
SELECT region, brand, cat, day AS month, margin AS brand_margin,
       sum(margin * nmv) FILTER (WHERE margin IS NOT NULL) OVER w
         / nullif(sum(nmv) FILTER (WHERE margin IS NOT NULL) OVER w, 0) AS cat_margin
FROM m WINDOW w AS (PARTITION BY region, cat)
"""

LAUNCH_PRICES_SQL = f"""
WITH {costs_cte()}, {_PACKS},
st AS (SELECT product_id, warehouse_id, arg_max_null(available, (observed_at, available)) AS stock
       FROM stock_close WHERE observed_at < {AS_OF_SQL} GROUP BY ALL),
rows AS (SELECT DISTINCT st.product_id, w.cohort_id, w.region FROM st JOIN warehouses w USING (warehouse_id) WHERE st.stock > 0),
cand AS (
  SELECT r.*, pk.pack_id, pk.buc FROM rows r JOIN pk USING (product_id)
  WHERE pk.deleted_at IS NULL OR pk.deleted_at > {AS_OF_SQL}
),
q AS (
  SELECT c.*, pl.price, pl.is_visible FROM cand c LEFT JOIN price_lists pl USING (cohort_id, pack_id)
  WHERE pl.price IS NULL OR pl.price <= 0 OR NOT coalesce(pl.is_visible, true)
),
t AS (SELECT DISTINCT * FROM targets WHERE day = DATE '2026-06-01'),
bt AS (SELECT region, brand, cat, first(margin) AS tm FROM t WHERE margin IS NOT NULL GROUP BY ALL),
ct AS (SELECT region, cat, sum(margin * nmv) FILTER (WHERE margin IS NOT NULL)
                         / nullif(sum(nmv) FILTER (WHERE margin IS NOT NULL), 0) AS cat_tm FROM t GROUP BY ALL),
x AS (
  SELECT q.cohort_id, q.pack_id, q.product_id, c.wac_p AS wac, coalesce(bt.tm, ct.cat_tm, 0.10) AS tm, q.buc
  FROM q JOIN ncosts c ON c.product_id = q.product_id AND c.from_at <= {AS_OF_SQL} AND (c.to_at IS NULL OR {AS_OF_SQL} < c.to_at)
  LEFT JOIN products p ON p.product_id = q.product_id
  LEFT JOIN bt ON bt.region = q.region AND bt.brand = p.brand AND bt.cat = p.cat
  LEFT JOIN ct ON ct.region = q.region AND ct.cat = p.cat
  WHERE c.wac_p > 0
)
SELECT DISTINCT ON (cohort_id, pack_id) cohort_id, pack_id, product_id, wac, tm,
       round_even(wac * buc / (1 - tm) * 4, 0) / 4 AS price
FROM x
"""

UNDER_TARGET_REPRICING_SQL = f"""
WITH {valid_lines_cte(lookback_days=0)}, {costs_cte()},
a AS (SELECT product_id, warehouse_id, sum(units) AS units, sum(nmv) AS nmv FROM valid GROUP BY ALL),
j AS (SELECT a.*, c.wac_p AS wac, (a.nmv - a.units * c.wac_p) / a.nmv AS margin
      FROM a JOIN ncosts c ON c.product_id = a.product_id AND c.from_at <= {AS_OF_SQL} AND (c.to_at IS NULL OR {AS_OF_SQL} < c.to_at)
      WHERE a.nmv > 0 AND c.wac_p > 0)
SELECT product_id, warehouse_id, units, nmv, wac, margin, round_even(wac / (1 - 0.06) * 4, 0) / 4 AS new_price
FROM j WHERE margin < 0.06 AND NOT EXISTS (
  SELECT 1 FROM price_actions p WHERE p.product_id = j.product_id AND p.warehouse_id = j.warehouse_id
    AND CAST(p.created_at AS DATE) = DATE '2026-06-30' AND p.created_at < {AS_OF_SQL})
"""
