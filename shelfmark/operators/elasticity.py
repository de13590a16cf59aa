"""How strongly demand responds to price."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS
from ..functions import as_date, div
from ..functions.sqltext import daily_close_cte, valid_lines_cte
from ..sources import Tables
from .stock import SKU, daily_close, daily_units, sales_stock_panel_from


def price_elasticity(order_lines: DataFrame, shop_orders: DataFrame, stock_close: DataFrame, *,
                     as_of: _dt.datetime = DEFAULT_AS_OF, min_spread: float = 1.01) -> DataFrame:
    """Slope of log units over log price per product, from the days each SKU row
    was in stock, with its standard error.

    Prices and units are taken relative to the SKU row's own mean, so differences
    between warehouses play no part; SKU rows whose price hardly moved are left out.
    The sums that a regression needs are added up per SKU row, then per product.
    """
    today = as_date(as_of)
    first = today - _dt.timedelta(days=FEATURE_LOOKBACK_DAYS)
    panel = sales_stock_panel_from(
        daily_units(order_lines, shop_orders, as_of=as_of, lo=first, hi=today), daily_close(stock_close, lo_day=first, hi_day=today))
    seen = panel.filter(F.col("in_stock") & (F.col("units") > 0) & (F.col("nmv") > 0)).withColumn("price", F.col("nmv") / F.col("units"))
    x, y, n = F.log("price"), F.log(F.col("units").cast("double")), F.count("*")
    rows = seen.groupBy(*SKU).agg(
        n.alias("days"), (F.max("price") / F.min("price")).alias("spread"), (F.var_pop(x) * n).alias("xx"),
        (F.var_pop(y) * n).alias("yy"), (F.covar_pop(x, y) * n).alias("xy")).filter(F.col("spread") > min_spread)
    sums = rows.groupBy("product_id").agg(F.count("*").alias("warehouses"), *(F.sum(c).alias(c) for c in ("days", "xx", "yy", "xy")))
    slope = F.col("xy") / F.col("xx")
    free = F.col("days") - F.col("warehouses") - 1
    left = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select("product_id", "warehouses", "days", F.round(slope, 6).alias("elasticity"),
                       F.round(F.when(free > 0, F.sqrt(div(left, free) / F.col("xx"))), 6).alias("std_error"))


def run_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_elasticity(t.order_lines, t.shop_orders, t.stock_close)


PRICE_ELASTICITY_SQL = f"""
WITH {valid_lines_cte(lookback_days=120)}, {daily_close_cte()},
c AS (SELECT *, lag(close) OVER (PARTITION BY product_id, warehouse_id ORDER BY day) AS opening FROM closes
      WHERE day >= DATE '2026-06-30' - 120 AND day < DATE '2026-06-30'),
u AS (SELECT product_id, warehouse_id, day, sum(units) AS units, sum(nmv) AS nmv FROM valid GROUP BY ALL),
o AS (SELECT product_id, warehouse_id, ln(nmv / units) AS x, ln(units) AS y FROM u JOIN c USING (product_id, warehouse_id, day)
      WHERE close > 0 AND opening > 0 AND units > 0 AND nmv > 0),
w AS (SELECT product_id, warehouse_id, x - avg(x) OVER s AS x, y - avg(y) OVER s AS y, max(x) OVER s - min(x) OVER s AS spread
      FROM o WINDOW s AS (PARTITION BY product_id, warehouse_id)),
k AS (SELECT *, sum(x * y) OVER (PARTITION BY product_id) / sum(x * x) OVER (PARTITION BY product_id) AS e FROM w WHERE spread > ln(1.01))
SELECT product_id, count(DISTINCT warehouse_id) AS warehouses, count(*) AS days, round(any_value(e), 6) AS elasticity,
       round(CASE WHEN count(*) - count(DISTINCT warehouse_id) > 1
             THEN sqrt(sum((y - e * x) ** 2) / (count(*) - count(DISTINCT warehouse_id) - 1) / sum(x * x)) END, 6) AS std_error
FROM k GROUP BY product_id
"""
