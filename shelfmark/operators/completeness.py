"""How complete the sales were when the next morning's run read them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CANCELLED_STATUSES, DEFAULT_AS_OF, DEMAND_CHANNELS, SALES_LOOKBACK_DAYS
from ..functions import as_date, div, ts
from ..functions.sqltext import AS_OF_SQL
from ..sources import Tables
from .sales import LINE_COLUMNS

READ_AT_HOUR = 8


def sales_completeness(order_lines: DataFrame, shop_orders: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                       days: int = SALES_LOOKBACK_DAYS) -> DataFrame:
    """Per day and warehouse: the sales known at 08:00 the next morning, those known
    now, what came late and what was withdrawn since.

    A line was known when it and its order had been loaded by then, and the order
    counts in the state it had then. Both states of all orders come from one pass:
    each line is judged by the order's last version before its day's cutoff and by
    the last of all.
    """
    first = _dt.datetime.combine(as_date(as_of) - _dt.timedelta(days=days), _dt.time())
    same = [c for c in LINE_COLUMNS if c != "loaded_at"]
    lines = order_lines.select(*LINE_COLUMNS).filter(
        (F.col("item_count") != 0) & F.col("total_price").isNotNull() & (F.col("created_at") < ts(as_of)) & (F.col("created_at") >= ts(first)))
    # The sales fact keeps reloads of a line apart; what counts here is when it first came.
    lines = lines.groupBy(*same).agg(F.min("loaded_at").alias("loaded_at")).withColumn("day", F.to_date("created_at"))
    cutoff = F.date_add("day", 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(READ_AT_HOUR))
    lines = lines.withColumn("cutoff", cutoff).filter(F.col("cutoff") <= ts(as_of))
    good = ~F.col("status_id").isin(*CANCELLED_STATUSES) & F.lower(F.trim("channel")).isin(*DEMAND_CHANNELS)
    versions = shop_orders.groupBy("order_id").agg(F.array_sort(F.collect_set(
        F.struct("loaded_at", "status_id", F.coalesce(good, F.lit(False)).alias("good")))).alias("versions"))
    joined = lines.join(versions, "order_id")
    last = lambda found: F.coalesce(F.element_at(found, -1).getField("good"), F.lit(False))
    then = F.filter("versions", lambda v: v.loaded_at <= F.col("cutoff"))
    judged = joined.select("day", "warehouse_id", F.col("total_price").alias("nmv"), last(F.col("versions")).alias("final"),
                           (F.when(F.size(then) > 0, last(then)).otherwise(False) & (F.col("loaded_at") <= F.col("cutoff"))).alias("known"))
    known, final = F.col("known"), F.col("final")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("nmv"))), F.lit(0.0))
    return judged.filter(known | final).groupBy("day", "warehouse_id").agg(
        F.count_if(known).alias("known_lines"), F.count_if(final).alias("final_lines"), total(known).alias("known_nmv"),
        total(final).alias("final_nmv"), total(final & ~known).alias("late_nmv"), total(known & ~final).alias("withdrawn_nmv"),
    ).withColumn("completeness", div(F.col("known_nmv"), F.col("final_nmv")))


def run_sales_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_completeness(t.order_lines, t.shop_orders)


SALES_COMPLETENESS_SQL = f"""
WITH l AS (SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at FROM order_lines
  WHERE item_count <> 0 AND total_price IS NOT NULL AND created_at < {AS_OF_SQL}
    AND CAST(created_at AS DATE) >= CAST({AS_OF_SQL} AS DATE) - 240 GROUP BY ALL),
m AS (SELECT *, row_number() OVER () AS line, CAST(created_at AS DATE) AS day,
             CAST(created_at AS DATE) + INTERVAL 32 HOUR AS cutoff FROM l),
j AS (SELECT m.line, m.day, m.warehouse_id, m.total_price AS nmv, m.loaded_at <= m.cutoff AS here,
             coalesce(o.status_id NOT IN (7, 12) AND lower(trim(o.channel)) IN ('retailer', 'telesales'), false) AS good,
             o.loaded_at <= m.cutoff AS early,
             row_number() OVER (PARTITION BY line ORDER BY o.loaded_at DESC, o.status_id DESC) AS last,
             row_number() OVER (PARTITION BY line, o.loaded_at <= m.cutoff ORDER BY o.loaded_at DESC, o.status_id DESC) AS last_then
      FROM m JOIN shop_orders o USING (order_id) WHERE m.cutoff <= {AS_OF_SQL}),
f AS (SELECT line, day, warehouse_id, nmv, bool_or(good AND last = 1) AS final, bool_or(good AND here AND early AND last_then = 1) AS known
      FROM j GROUP BY ALL)
SELECT day, warehouse_id, count(*) FILTER (WHERE known) AS known_lines, count(*) FILTER (WHERE final) AS final_lines,
       coalesce(sum(nmv) FILTER (WHERE known), 0) AS known_nmv, coalesce(sum(nmv) FILTER (WHERE final), 0) AS final_nmv,
       coalesce(sum(nmv) FILTER (WHERE final AND NOT known), 0) AS late_nmv,
       coalesce(sum(nmv) FILTER (WHERE known AND NOT final), 0) AS withdrawn_nmv,
       coalesce(sum(nmv) FILTER (WHERE known), 0) / nullif(coalesce(sum(nmv) FILTER (WHERE final), 0), 0) AS completeness
FROM f WHERE known OR final GROUP BY ALL
"""
