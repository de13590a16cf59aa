"""Order state and the validated sales fact.

Every demand, margin and audience job reads the same fact: the latest state
of each order, its lines de-duplicated, restricted to demand channels and
non-cancelled orders.  The fact joins lines to order state on
``order_id``; that key is never skewed, unlike ``product_id``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import CANCELLED_STATUSES, DEFAULT_AS_OF, DEMAND_CHANNELS, SALES_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, hour_start, interval_lookup, ts
from ..functions.sqltext import AS_OF_SQL, costed_cte, costs_cte, order_state_cte, valid_lines_cte
from ..session import scratch_path
from ..sources import Tables
from .costs import cost_intervals

ORDER_COLUMNS = [
    "order_id", "parent_order_id", "retailer_id", "warehouse_id", "district_id", "created_at",
    "delivered_at", "status_id", "channel", "order_price", "discount", "loaded_at",
]
LINE_COLUMNS = [
    "order_id", "product_id", "pack_id", "warehouse_id", "cohort_id", "item_count", "buc",
    "total_price", "sku_discount", "qty_discount", "created_at", "loaded_at",
]
# Days after a period end within which most deliveries fall (bounds the
# cost-interval expansion only; later deliveries are still costed exactly).
DELIVERY_HORIZON_DAYS = 14

FACT_COLUMNS = [
    "order_id", "retailer_id", "product_id", "pack_id", "warehouse_id", "cohort_id", "day",
    "created_at", "item_count", "buc", "units", "nmv", "sku_discount", "qty_discount",
]


def order_state(shop_orders: DataFrame, loaded_until: _dt.datetime | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Current state of each order: the row with the latest ``loaded_at``,
    ties to the higher status, plus the number of versions seen.

    ``columns`` limits the state to the order columns a caller needs, so the
    scan reads only those (a struct inside ``max_by`` is not pruned)."""
    keep = ORDER_COLUMNS if columns is None else [
        c for c in ORDER_COLUMNS if c in set(columns) | {"order_id", "loaded_at", "status_id"}]
    rows = shop_orders.select(*keep)
    if loaded_until is not None:
        rows = rows.filter(F.col("loaded_at") <= ts(loaded_until))
    # Orders are sorted once; a table of all orders of a task would take several times the memory.
    versions = Window.partitionBy("order_id")
    newest = versions.orderBy(F.col("loaded_at").desc(), F.col("status_id").desc())
    numbered = rows.repartition("order_id").withColumn("versions", F.count(F.lit(1)).over(versions)).withColumn(
        "_n", F.row_number().over(newest))
    return numbered.filter(F.col("_n") == 1).select(*keep, "versions")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines without exact repeats, dealt and sorted by order, so that a join
    with the orders needs neither again."""
    *others, last = LINE_COLUMNS
    alike = Window.partitionBy(*others).orderBy(last)
    # Among equal rows the rank stays and the number rises.
    first = F.row_number().over(alike) == F.rank().over(alike)
    return lines.repartition("order_id").withColumn("_first", first).filter("_first").drop("_first")


def latest_orders(shop_orders: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current state of each order as of a load time, with its version count and
    whether the chosen version arrived more than a day after the order."""
    st = order_state(shop_orders, loaded_until=as_of)
    late = F.col("loaded_at") > F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    return st.select(*ORDER_COLUMNS, F.col("versions").cast("bigint"), late.alias("is_late"))


def valid_lines(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    *,
    as_of: _dt.datetime | None = DEFAULT_AS_OF,
    lookback_days: int | None = SALES_LOOKBACK_DAYS,
    start: _dt.datetime | None = None,
    end: _dt.datetime | None = None,
    with_order: tuple[str, ...] = (),
) -> DataFrame:
    """The sales fact (clean_sales_fact).

    A line counts when its order's state is not cancelled, came through a
    demand channel, the line has items and a value, and it falls inside the
    lookback before ``as_of``.  Exact repeats of a line count once.  Extra
    order-state columns can be carried with ``with_order``.

    ``as_of=None`` drops the upper bound and ``lookback_days=None`` the lower
    one (the streaming twins and period extracts use that); ``start``/``end``
    bound ``created_at`` to ``[start, end)``.

    ``order_lines`` may also be a :func:`stored_fact`, which is only cut to the period.
    """
    settled = "units" in order_lines.columns
    lines = order_lines if settled else order_lines.select(*LINE_COLUMNS).filter(
        (F.col("item_count") != 0) & F.col("total_price").isNotNull()
    )
    if as_of is not None:
        lines = lines.filter(F.col("created_at") < ts(as_of))
        if lookback_days is not None:
            lo = as_date(as_of) - _dt.timedelta(days=lookback_days)
            # Bounding the raw timestamp lets the scan skip row groups.
            lines = lines.filter(F.col("created_at") >= ts(_dt.datetime.combine(lo, _dt.time())))
    if start is not None:
        lines = lines.filter(F.col("created_at") >= ts(start))
    if end is not None:
        lines = lines.filter(F.col("created_at") < ts(end))
    if settled:
        return lines.select(*FACT_COLUMNS, *[c for c in with_order if c not in FACT_COLUMNS])

    extra = [c for c in with_order if c not in ("order_id", "retailer_id")]
    state = order_state(shop_orders, columns=["retailer_id", "channel", *extra]).filter(
        ~F.col("status_id").isin(*CANCELLED_STATUSES)
        & F.lower(F.trim(F.col("channel"))).isin(*DEMAND_CHANNELS)
    )
    joined = distinct_lines(lines).join(state.select("order_id", "retailer_id", *extra), "order_id")
    return joined.select(
        "order_id", "retailer_id", "product_id", "pack_id", "warehouse_id", "cohort_id",
        F.to_date("created_at").alias("day"), "created_at", "item_count", "buc",
        (F.col("item_count") * F.col("buc")).alias("units"),
        F.col("total_price").alias("nmv"), "sku_discount", "qty_discount",
        *[F.col(c) for c in extra],
    )


def stored_fact(t: Tables) -> DataFrame:
    """The sales fact of the whole history, written once under the shared checkpoint
    folder. Jobs that look at sales many times pass it on as ``order_lines``."""
    path = scratch_path(t.spark, f"sales-fact-{uuid.uuid4().hex}")
    valid_lines(t.order_lines, t.shop_orders, as_of=None, lookback_days=None).write.parquet(path)
    return t.spark.read.parquet(path)


def clean_sales_fact(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    *,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Validated, de-duplicated sales lines."""
    return valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=lookback_days).select(
        *FACT_COLUMNS
    )


def rejected_lines(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    *,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Lines inside the lookback that the fact leaves out, each with the first
    reason that rejects it; the quarantine beside the fact."""
    lo = as_date(as_of) - _dt.timedelta(days=lookback_days)
    lines = order_lines.select(*LINE_COLUMNS).filter(
        (F.col("created_at") < ts(as_of))
        & (F.col("created_at") >= ts(_dt.datetime.combine(lo, _dt.time())))
    ).distinct()
    state = order_state(shop_orders, columns=["channel"]).select("order_id", "status_id", "channel")
    j = lines.join(state, "order_id", "left")
    reason = (
        F.when(F.col("status_id").isNull(), "unknown_order")
        .when(F.col("status_id").isin(*CANCELLED_STATUSES), "cancelled")
        .when(~F.coalesce(F.lower(F.trim("channel")).isin(*DEMAND_CHANNELS), F.lit(False)), "channel")
        .when(F.col("item_count") == 0, "no_items")
        .when(F.col("total_price").isNull(), "no_value")
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason"
    )


def write_sales_fact(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    path: str,
    *,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> None:
    """Write the fact partitioned by day, and its quarantine beside it.

    Dynamic partition overwrite replaces exactly the days this run produced,
    so a rerun for the same ``as_of`` replaces rather than duplicates.
    """
    spark = order_lines.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        fact = clean_sales_fact(order_lines, shop_orders, as_of=as_of, lookback_days=lookback_days)
        fact.write.mode("overwrite").partitionBy("day").parquet(f"{path}/fact")
        rej = rejected_lines(order_lines, shop_orders, as_of=as_of, lookback_days=lookback_days)
        rej.withColumn("day", F.to_date("created_at")).write.mode("overwrite").partitionBy(
            "day"
        ).parquet(f"{path}/quarantine")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def with_unit_cost(
    sales: DataFrame,
    costs: DataFrame,
    *,
    lo_day: _dt.date,
    hi_day: _dt.date,
    t_col: str = "created_at",
    name: str = "unit_cost",
) -> DataFrame:
    """Attach the product's ``wac_p`` valid at ``t_col`` (half-open; 0 when no
    row matches or the cost is NULL) and ``cogs = units * unit_cost``."""
    looked = interval_lookup(sales, cost_intervals(costs), "product_id", t_col, ["wac_p"], lo_day, hi_day)
    return looked.withColumn(name, F.coalesce(F.col("wac_p"), F.lit(0.0))).drop("wac_p").withColumn(
        "cogs", F.col("units") * F.col(name)
    )


def cost_at_sale(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    costs: DataFrame,
    *,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Each valid sales line with its unit cost at sale time and its COGS."""
    fact = clean_sales_fact(order_lines, shop_orders, as_of=as_of, lookback_days=lookback_days)
    lo = as_date(as_of) - _dt.timedelta(days=lookback_days)
    costed = with_unit_cost(fact, costs, lo_day=lo, hi_day=as_date(as_of))
    return costed.select(
        "order_id", "product_id", "pack_id", "warehouse_id", "created_at", "units", "nmv",
        "unit_cost", "cogs",
    )


def aggregate_daily(costed: DataFrame) -> DataFrame:
    """Daily totals per SKU row from costed sales lines."""
    return (
        costed.groupBy("day", "product_id", "warehouse_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("nmv").alias("nmv"),
            F.countDistinct("retailer_id").alias("retailers"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("cogs").alias("cogs"),
        )
        .withColumn("margin", div(F.col("nmv") - F.col("cogs"), F.col("nmv")))
    )


def daily_sku_sales(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    costs: DataFrame,
    *,
    as_of: _dt.datetime | None = DEFAULT_AS_OF,
    lookback_days: int | None = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Daily units, revenue, buyers, orders, COGS and margin per SKU row."""
    fact = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=lookback_days)
    if as_of is not None and lookback_days is not None:
        lo, hi = as_date(as_of) - _dt.timedelta(days=lookback_days), as_date(as_of)
    else:
        lo, hi = _dt.date(2000, 1, 1), (as_date(as_of) if as_of else _dt.date(2100, 1, 1))
    costed = with_unit_cost(fact, costs, lo_day=lo, hi_day=hi)
    return aggregate_daily(costed).select(
        "day", "product_id", "warehouse_id", "units", "nmv", "retailers", "orders", "cogs", "margin"
    )


def _sku_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id", "warehouse_id").agg(
        F.sum("units").alias("units"),
        F.sum("nmv").alias("nmv"),
        F.countDistinct("retailer_id").alias("retailers"),
    )


def uth_sales(order_lines: DataFrame, shop_orders: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's sales per SKU row before the current hour."""
    h = hour_start(as_of)
    fact = valid_lines(order_lines, shop_orders, as_of=h, lookback_days=0)
    return _sku_totals(fact.filter(F.col("day") == day_lit(as_of)))


def last_hour_sales(
    order_lines: DataFrame, shop_orders: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sales per SKU row in the previous full hour of today; empty at hour 0."""
    h = hour_start(as_of)
    fact = valid_lines(order_lines, shop_orders, as_of=h, lookback_days=0)
    fact = fact.filter(
        (F.col("created_at") >= ts(h - _dt.timedelta(hours=1))) & (F.col("day") == day_lit(as_of))
    )
    return _sku_totals(fact)


def realised_discount(
    order_lines: DataFrame, shop_orders: DataFrame, costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Discount given over revenue since yesterday, with net price and margin."""
    fact = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=1)
    lo = as_date(as_of) - _dt.timedelta(days=1)
    costed = with_unit_cost(fact, costs, lo_day=lo, hi_day=as_date(as_of))
    disc = F.col("item_count") * (F.col("sku_discount") + F.col("qty_discount"))
    agg = costed.groupBy("product_id", "warehouse_id").agg(
        F.sum("units").alias("units"),
        F.sum("nmv").alias("nmv"),
        F.sum(disc).alias("discount_value"),
        F.sum("cogs").alias("cogs"),
    )
    return agg.select(
        "product_id", "warehouse_id", "units", "nmv", "discount_value",
        div(F.col("discount_value"), F.col("nmv")).alias("discount_rate"),
        div(F.col("nmv"), F.col("units")).alias("net_unit_price"),
        div(F.col("nmv") - F.col("cogs"), F.col("nmv")).alias("net_margin"),
    )


def order_economics(
    order_lines: DataFrame,
    shop_orders: DataFrame,
    costs: DataFrame,
    *,
    start: _dt.datetime,
    end: _dt.datetime,
) -> DataFrame:
    """Line extract of a period with the order discount spread by line value and
    the cost valid at delivery time (cost = revenue without one)."""
    fact = valid_lines(
        order_lines, shop_orders, as_of=None, lookback_days=None, start=start, end=end,
        with_order=("discount", "delivered_at"),
    )
    w_order = F.sum("nmv").over(Window.partitionBy("order_id"))
    fact = fact.withColumn("_order_nmv", w_order)
    looked = interval_lookup(
        fact, cost_intervals(costs), "product_id", "delivered_at", ["wac_p"],
        as_date(start), as_date(end) + _dt.timedelta(days=DELIVERY_HORIZON_DAYS),
    )
    line_discount = F.coalesce(div(F.col("discount") * F.col("nmv"), F.col("_order_nmv")), F.lit(0.0))
    cost = F.when(
        F.col("delivered_at").isNotNull() & F.col("wac_p").isNotNull(), F.col("units") * F.col("wac_p")
    ).otherwise(F.col("nmv"))
    return looked.select(
        "order_id", "product_id", "pack_id", "warehouse_id", "created_at", "units", "nmv",
        line_discount.alias("line_discount"), cost.alias("cost"),
    )


# ---------------------------------------------------------------- entry points


def run_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    return latest_orders(Tables(spark, root).shop_orders)


def run_clean_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return clean_sales_fact(t.order_lines, t.shop_orders)


def run_cost_at_sale(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost_at_sale(t.order_lines, t.shop_orders, t.costs)


def run_daily_sku_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_sku_sales(t.order_lines, t.shop_orders, t.costs)


def run_uth_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return uth_sales(t.order_lines, t.shop_orders)


def run_last_hour_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return last_hour_sales(t.order_lines, t.shop_orders)


def run_realised_discount(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return realised_discount(t.order_lines, t.shop_orders, t.costs)


def run_rejected_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rejected_lines(t.order_lines, t.shop_orders)


def run_order_economics(spark: SparkSession, root: str) -> DataFrame:
    """The order extract of June 2026 (the last full month of the extracts)."""
    t = Tables(spark, root)
    return order_economics(
        t.order_lines, t.shop_orders, t.costs,
        start=_dt.datetime(2026, 6, 1), end=_dt.datetime(2026, 7, 1),
    )


# ---------------------------------------------------------------- plain SQL

LATEST_ORDERS_SQL = f"""
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, status_id DESC) AS rn
  FROM shop_orders WHERE loaded_at <= {AS_OF_SQL}
)
SELECT order_id, parent_order_id, retailer_id, warehouse_id, district_id, created_at, delivered_at,
       status_id, channel, order_price, discount, loaded_at, versions,
       loaded_at > created_at + INTERVAL 24 HOUR AS is_late
FROM ranked WHERE rn = 1
"""

CLEAN_SALES_FACT_SQL = f"""
WITH {valid_lines_cte()}
SELECT * FROM valid
"""

COST_AT_SALE_SQL = f"""
WITH {valid_lines_cte()}, {costed_cte()}
SELECT order_id, product_id, pack_id, warehouse_id, created_at, units, nmv, unit_cost, cogs FROM costed
"""

DAILY_SKU_SALES_SQL = f"""
WITH {valid_lines_cte()}, {costed_cte()}
SELECT day, product_id, warehouse_id, sum(units) AS units, sum(nmv) AS nmv,
       count(DISTINCT retailer_id) AS retailers, count(DISTINCT order_id) AS orders,
       sum(cogs) AS cogs, CASE WHEN sum(nmv) <> 0 THEN (sum(nmv) - sum(cogs)) / sum(nmv) END AS margin
FROM costed GROUP BY ALL
"""

UTH_SALES_SQL = f"""
WITH {valid_lines_cte(lookback_days=0, extra_where="l.created_at < TIMESTAMP '2026-06-30 15:00:00'")}
SELECT product_id, warehouse_id, sum(units) AS units, sum(nmv) AS nmv,
       count(DISTINCT retailer_id) AS retailers
FROM valid WHERE day = DATE '2026-06-30' GROUP BY ALL
"""

LAST_HOUR_SALES_SQL = f"""
WITH {valid_lines_cte(lookback_days=0, extra_where="l.created_at >= TIMESTAMP '2026-06-30 14:00:00'")}
SELECT product_id, warehouse_id, sum(units) AS units, sum(nmv) AS nmv,
       count(DISTINCT retailer_id) AS retailers
FROM valid WHERE day = DATE '2026-06-30' GROUP BY ALL
"""

REALISED_DISCOUNT_SQL = f"""
WITH {valid_lines_cte(lookback_days=1)}, {costed_cte()},
agg AS (
  SELECT product_id, warehouse_id, sum(units) AS units, sum(nmv) AS nmv,
         sum(item_count * (sku_discount + qty_discount)) AS discount_value, sum(cogs) AS cogs
  FROM costed GROUP BY ALL
)
SELECT product_id, warehouse_id, units, nmv, discount_value,
       CASE WHEN nmv <> 0 THEN discount_value / nmv END AS discount_rate,
       CASE WHEN units <> 0 THEN nmv / units END AS net_unit_price,
       CASE WHEN nmv <> 0 THEN (nmv - cogs) / nmv END AS net_margin
FROM agg
"""

ORDER_ECONOMICS_SQL = f"""
WITH {valid_lines_cte(as_of=None, extra_where="l.created_at >= TIMESTAMP '2026-06-01 00:00:00' AND l.created_at < TIMESTAMP '2026-07-01 00:00:00'", extra_cols="s.discount, s.delivered_at")},
{costs_cte()},
withsum AS (SELECT *, sum(nmv) OVER (PARTITION BY order_id) AS order_nmv FROM valid)
SELECT v.order_id, v.product_id, v.pack_id, v.warehouse_id, v.created_at, v.units, v.nmv,
       coalesce(CASE WHEN order_nmv <> 0 THEN v.discount * v.nmv / order_nmv END, 0) AS line_discount,
       CASE WHEN v.delivered_at IS NOT NULL AND c.wac_p IS NOT NULL THEN v.units * c.wac_p ELSE v.nmv END AS cost
FROM withsum v LEFT JOIN ncosts c
  ON c.product_id = v.product_id AND c.from_at <= v.delivered_at AND (c.to_at IS NULL OR v.delivered_at < c.to_at)
"""

REJECTED_SALES_LINES_SQL = f"""
WITH {order_state_cte()},
l AS (SELECT DISTINCT * FROM order_lines
      WHERE created_at < {AS_OF_SQL} AND created_at >= TIMESTAMP '2025-11-02 00:00:00'),
j AS (SELECT l.*, s.status_id, s.channel FROM l LEFT JOIN state s USING (order_id)),
r AS (SELECT j.*, CASE WHEN status_id IS NULL THEN 'unknown_order' WHEN status_id IN (7, 12) THEN 'cancelled'
                       WHEN NOT coalesce(lower(trim(channel)) IN ('retailer', 'telesales'), false) THEN 'channel'
                       WHEN item_count = 0 THEN 'no_items' WHEN total_price IS NULL THEN 'no_value' END AS reason
      FROM j)
SELECT order_id, product_id, pack_id, warehouse_id, cohort_id, item_count, buc, total_price, sku_discount,
       qty_discount, created_at, loaded_at, reason
FROM r WHERE reason IS NOT NULL
"""
