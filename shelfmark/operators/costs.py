"""Cost validity intervals and the cost views derived from them.

Cost rows are revisions of a product's weighted average cost.  They are
meant not to overlap; where a feed does overlap them, a revision is taken to
be valid until the product's next revision begins (or its own ``to_at``,
whichever comes first), so every instant has at most one cost and no join
can multiply sales lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF
from ..functions import rows_valid_at, ts
from ..sources import Tables

COST_COLUMNS = ["product_id", "from_at", "to_at", "wac1", "wac4", "wac_p"]


def cost_intervals(costs: DataFrame) -> DataFrame:
    """Non-overlapping cost intervals per product (copies removed)."""
    c = costs.select(*COST_COLUMNS).dropDuplicates(["product_id", "from_at"])
    nxt = F.lead("from_at").over(Window.partitionBy("product_id").orderBy("from_at"))
    return c.withColumn("to_at", F.least(F.col("to_at"), nxt))


def cost_as_of(costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The cost row valid at ``as_of`` per product (half-open, J4)."""
    return rows_valid_at(cost_intervals(costs), ts(as_of))


def intraday_cost(costs: DataFrame, receipts: DataFrame, stock: DataFrame, *,
                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cost updated within the day from received but unbooked purchases.

    ``receipts``: ``(product_id, warehouse_id, received, booked, unit_price)``
    of today; ``stock``: ``(product_id, warehouse_id, stock)``.  With
    ``u = max(received - booked, 0)`` summed per product,
    ``wac1' = ((stock + booked) wac1 + u price) / (stock + booked + u)`` and
    ``wac_p`` is scaled by the same ratio.  Products without unbooked
    quantity keep their cost.
    """
    r = receipts.groupBy("product_id").agg(
        F.sum(F.greatest(F.col("received") - F.col("booked"), F.lit(0))).alias("u"),
        F.sum("booked").alias("booked"),
        F.try_divide(F.sum(F.greatest(F.col("received") - F.col("booked"), F.lit(0)) * F.col("unit_price")),
                     F.sum(F.greatest(F.col("received") - F.col("booked"), F.lit(0)))).alias("price"))
    st = stock.groupBy("product_id").agg(F.sum(F.greatest(F.col("stock"), F.lit(0))).alias("stock"))
    c = cost_as_of(costs, as_of=as_of).select("product_id", "wac1", "wac_p")
    j = c.join(r, "product_id").join(st, "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0)))
    base = F.col("stock") + F.col("booked")
    new1 = F.try_divide(base * F.col("wac1") + F.col("u") * F.col("price"), base + F.col("u"))
    new1 = F.when((F.col("u") > 0) & F.col("price").isNotNull(), new1).otherwise(F.col("wac1"))
    ratio = F.try_divide(new1, F.col("wac1"))
    return j.select("product_id", "stock", "booked", F.col("u").alias("unbooked"), F.col("price").alias("receipt_price"),
                    "wac1", "wac_p", new1.alias("wac1_now"),
                    F.coalesce(F.col("wac_p") * ratio, F.col("wac_p")).alias("wac_p_now"))


def announced_cost_rises(requests: DataFrame, costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                         lookback_months: int = 2, due_days: int = 7,
                         band: tuple[float, float] = (0.02, 0.5)) -> DataFrame:
    """Supplier-announced cost rises due within ``due_days`` of ``as_of``.

    ``requests``: ``(product_id, requested_at, due_at, new_cost)``.  Per
    product the latest request of the last ``lookback_months`` months that is
    due within +-``due_days``; kept when it lies 2% to 50% above ``wac1``;
    the projected ``wac_p`` scales with it.
    """
    lo = as_of - _dt.timedelta(days=31 * lookback_months)
    r = requests.filter((F.col("requested_at") >= ts(lo)) & (F.col("requested_at") < ts(as_of))
                        & (F.abs(F.datediff(F.col("due_at"), ts(as_of))) <= due_days))
    last = r.groupBy("product_id").agg(F.max_by(F.struct("requested_at", "due_at", "new_cost"),
                                                 F.struct("requested_at", "new_cost")).alias("_r"))
    c = cost_as_of(costs, as_of=as_of).select("product_id", "wac1", "wac_p")
    j = last.select("product_id", "_r.*").join(c, "product_id").filter(F.col("wac1") > 0)
    rise = F.col("new_cost") / F.col("wac1") - 1
    return j.filter((rise >= band[0]) & (rise <= band[1])).select(
        "product_id", "requested_at", "due_at", "new_cost", "wac1", rise.alias("rise"),
        (F.col("wac_p") * (1 + rise)).alias("projected_wac_p"))


def commercial_minimums(minimum_prices: DataFrame, costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                        region_parents: DataFrame | None = None, early_days: int = 7,
                        max_over_cost: float = 1.5) -> DataFrame:
    """Latest valid commercial minimum price per product and region.

    ``minimum_prices``: ``(product_id, region, min_price, created_at,
    deleted_at)``.  Rows since the month began count (since last month's
    start before day ``early_days``); the latest undeleted one wins and is
    kept when below ``max_over_cost * wac1``.  ``region_parents``
    (``region, parent_region``) fans a parent's minimum out to child regions
    that have none of their own.
    """
    first = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    if as_of.day < early_days:
        first = (first - _dt.timedelta(days=1)).replace(day=1)
    m = minimum_prices.filter((F.col("created_at") >= ts(first)) & (F.col("created_at") < ts(as_of))
                              & (F.col("deleted_at").isNull() | (F.col("deleted_at") > ts(as_of))))
    last = m.groupBy("product_id", "region").agg(
        F.max_by("min_price", F.struct("created_at", "min_price")).alias("cmin"), F.max("created_at").alias("set_at"))
    if region_parents is not None:
        kids = region_parents.select("region", F.col("parent_region").alias("_p"))
        fan = last.join(kids, last.region == kids._p).select("product_id", kids.region, "cmin", "set_at")
        last = last.unionByName(fan.join(last.select("product_id", "region"), ["product_id", "region"], "left_anti"))
    c = cost_as_of(costs, as_of=as_of).select("product_id", "wac1")
    return last.join(c, "product_id").filter(F.col("cmin") < max_over_cost * F.col("wac1")).select(
        "product_id", "region", "cmin", "set_at", "wac1")


def run_commercial_minimums(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    entries = t.product_settings.select("product_id", F.explode("minimum_prices").alias("m")).select("product_id", "m.*")
    return commercial_minimums(entries, t.costs)
