"""Supply per SKU row: purchase orders on their way, and sales and stock of
child warehouses rolled up to the warehouse that feeds them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import as_date, day_lit, ts
from ..sources import Tables
from .sales import valid_lines

SKU = ["product_id", "warehouse_id"]


def parent_warehouse_totals(warehouses: DataFrame, order_lines: DataFrame, shop_orders: DataFrame,
                            stock_close: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Units, revenue, buyers and stock per product and parent warehouse.

    A warehouse counts towards its parent, one level up, or towards itself
    without one.  A buyer at both counts once.  Where the parent has no stock
    of its own, that of its children is its effective stock.
    """
    up = F.broadcast(warehouses.select("warehouse_id", "parent_id").dropDuplicates(["warehouse_id"]))
    parent = F.coalesce("parent_id", "warehouse_id")
    sold = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(F.col("day") < day_lit(as_of))
    sales = sold.join(up, "warehouse_id", "left").groupBy("product_id", parent.alias("warehouse_id")).agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("nmv").alias("nmv"),
        F.countDistinct("retailer_id").alias("retailers"))
    now = stock_close.filter(F.col("observed_at") < ts(as_of)).groupBy(*SKU).agg(
        F.max_by("available", F.struct("observed_at", "available")).alias("available")).join(up, "warehouse_id", "left")
    # A child that is a parent itself lends its stock upwards and keeps it as its own.
    moved = now.filter(parent != F.col("warehouse_id")).select(
        "product_id", parent.alias("warehouse_id"), F.lit(None).cast("bigint").alias("own"), F.col("available").alias("child"),
        F.lit(True).alias("counts"))
    own = now.select(*SKU, F.col("available").alias("own"), F.lit(None).cast("bigint").alias("child"),
                     (parent == F.col("warehouse_id")).alias("counts"))
    stock = own.unionByName(moved).groupBy(*SKU).agg(
        F.max("own").alias("own_stock"), F.sum("child").alias("child_stock"), F.max("counts").alias("counts"))
    effective = F.when(F.coalesce("own_stock", F.lit(0)) == 0, F.coalesce("child_stock", "own_stock")).otherwise(F.col("own_stock"))
    return sales.join(stock, SKU, "full").filter(F.col("units").isNotNull() | F.col("counts")).select(
        *SKU, F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), F.coalesce("nmv", F.lit(0.0)).alias("nmv"),
        F.coalesce("retailers", F.lit(0)).cast("bigint").alias("retailers"), "own_stock", effective.alias("stock"))


def _hours(n: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (n * 3600).cast("decimal(18,6)"))


def purchase_order_status(purchase_orders: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 15,
                          default_lead_hours: float = 72.0, refused_delay_hours: float = 48.0) -> DataFrame:
    """The latest purchase order of each SKU row, how many are unconfirmed, and
    when the latest should arrive.

    Repeated rows and the case of a status change nothing.  The lead time is
    the one its suppliers updated last; a refused order arrives later.  An
    arrival before today is unknown.
    """
    today = _dt.datetime.combine(as_date(as_of), _dt.time())
    status = F.lower(F.trim("confirmation_status"))
    lead = F.array_max(F.transform(F.filter("lead_times", lambda x: x.updated_at.isNotNull()),
                                   lambda x: F.struct(x.updated_at.alias("updated_at"), x.lead_hours.alias("lead_hours"))))
    orders = purchase_orders.filter(
        (F.col("created_at") < ts(as_of)) & (F.col("created_at") >= ts(today - _dt.timedelta(days=days)))
    ).groupBy(*SKU, "created_at").agg(
        F.min(F.struct((-F.coalesce("ordered_qty", F.lit(0))).alias("less"), status.isNull().alias("unknown"),
                       status.alias("status"))).alias("first"),
        F.max(F.coalesce(status != "yes", F.lit(False)).cast("bigint")).alias("open"),
        F.max(lead).alias("lead"))
    last = orders.groupBy(*SKU).agg(
        F.max("created_at").alias("last_po_at"), F.max_by(F.struct("first", "lead"), "created_at").alias("o"),
        F.sum("open").alias("unconfirmed"))
    last = last.select(*SKU, "last_po_at", F.col("o.first.status").alias("confirmation_status"),
                       (-F.col("o.first.less")).alias("ordered_qty"), "unconfirmed",
                       F.coalesce("o.lead.lead_hours", F.lit(default_lead_hours)).alias("lead_hours"))
    late = F.when(F.col("confirmation_status") == "no", refused_delay_hours).otherwise(0.0)
    expected = F.col("last_po_at") + _hours(F.col("lead_hours") + late)
    return last.withColumn("expected_at", F.when(expected >= ts(today), expected))


def run_parent_warehouse_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parent_warehouse_totals(t.warehouses, t.order_lines, t.shop_orders, t.stock_close)


def run_purchase_order_status(spark: SparkSession, root: str) -> DataFrame:
    return purchase_order_status(Tables(spark, root).purchase_orders)
