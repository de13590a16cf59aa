"""Margin history per SKU row: volatility, outlier fences, peaks, decayed
boundaries, the most profitable margin and the margin tiers built on them.

Everything starts from ``daily_sku_sales`` (one row per SKU row and day), so
the windows and percentiles below hold days of one key, never sales lines.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, percentiles
from ..functions.sqltext import costed_cte, valid_lines_cte
from ..session import reliable_checkpoint
from ..sources import Tables
from .sales import daily_sku_sales

SKU = ["product_id", "warehouse_id"]


def _daily_window(order_lines, shop_orders, costs, *, as_of, days) -> DataFrame:
    today = as_date(as_of)
    d = daily_sku_sales(order_lines, shop_orders, costs, as_of=as_of, lookback_days=days)
    return d.filter((F.col("day") >= day_lit(today - _dt.timedelta(days=days))) & (F.col("day") < day_lit(today)))


def margin_volatility(order_lines, shop_orders, costs, products, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                      days: int = 90, weights: tuple[float, float, float] = (0.6, 0.3, 0.1)) -> DataFrame:
    """Mean daily margin per SKU row and a blend of the day-to-day deviation of
    its own, its brand's and its category's margins.

    Brand and category series pool all warehouses; they are computed once per
    group and joined back, so the hot brand never forms one large window.
    """
    d = _daily_window(order_lines, shop_orders, costs, as_of=as_of, days=days).filter(F.col("nmv") > 0)
    d = d.join(products.select("product_id", "brand", "cat"), "product_id", "left")

    def level_sd(col: str) -> DataFrame:
        per_day = d.groupBy(col, "day").agg(
            ((F.sum("nmv") - F.sum("cogs")) / F.sum("nmv")).alias("m")
        )
        return per_day.groupBy(col).agg(F.stddev_samp("m").alias(f"s_{col}"))

    sku = d.groupBy(*SKU).agg(
        F.first("brand").alias("brand"), F.first("cat").alias("cat"),
        F.avg("margin").alias("mean_margin"), F.stddev_samp("margin").alias("s_p"),
    )
    b, c = level_sd("brand"), level_sd("cat")
    j = sku.join(b, sku.brand.eqNullSafe(b.brand), "left").drop(b.brand)
    j = j.join(c, j.cat.eqNullSafe(c.cat), "left").drop(c.cat)
    def z(x: str) -> Column:
        return F.coalesce(F.col(x), F.lit(0.0))

    vol = weights[0] * z("s_p") + weights[1] * z("s_brand") + weights[2] * z("s_cat")
    return j.select(*SKU, "mean_margin", vol.alias("volatility"))


def iqr_fences(df: DataFrame, keys: list[str], col: str, *, q_lo: float = 0.25, q_hi: float = 0.75,
               k_lo: float = 1.5, k_hi: float = 1.5) -> DataFrame:
    """Per-group interquartile fences ``lo``/``hi`` and a ``kept`` flag."""
    q = df.groupBy(*keys).agg(percentiles(col, [q_lo, q_hi]).alias("_q"))
    q = q.select(*keys, (F.col("_q")[0] - k_lo * (F.col("_q")[1] - F.col("_q")[0])).alias("lo"),
                 (F.col("_q")[1] + k_hi * (F.col("_q")[1] - F.col("_q")[0])).alias("hi"))
    j = df.join(q, keys)
    return j.withColumn("kept", (F.col(col) >= F.col("lo")) & (F.col(col) <= F.col("hi")))


def margin_outlier_filter(order_lines, shop_orders, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                          days: int = FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Daily SKU margins of the last ``days`` days with per-SKU IQR fences."""
    d = _daily_window(order_lines, shop_orders, costs, as_of=as_of, days=days).filter(F.col("margin").isNotNull())
    return iqr_fences(d, SKU, "margin").select(*SKU, "day", "margin", "lo", "hi", "kept")


def _day_number(c: Column) -> Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def peak_margin(order_lines, shop_orders, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 240,
                fence_days: int = 30, product_fence_days: int = 60, floor_value: float = 0.07,
                product_cap: float = 0.3) -> DataFrame:
    """Highest sustainable margin per SKU row and per product.

    A day counts when its margin lies inside the interquartile fences of the
    trailing ``fence_days`` (range frame on the day number, J8).  The SKU
    peak is the highest such margin, replaced by ``floor_value`` when
    negative.  The product peak uses ``product_fence_days`` fences and is
    the revenue-weighted mean of its warehouses' positive peaks, capped.
    """
    d = _daily_window(order_lines, shop_orders, costs, as_of=as_of, days=days).filter(F.col("margin").isNotNull())
    d = d.withColumn("_dn", _day_number(F.col("day")))

    def fenced(n: int) -> Column:
        w = Window.partitionBy(*SKU).orderBy("_dn").rangeBetween(-n, 0)
        q = percentiles("margin", [0.25, 0.75]).over(w)
        iqr = q[1] - q[0]
        return (F.col("margin") >= q[0] - 1.5 * iqr) & (F.col("margin") <= q[1] + 1.5 * iqr)

    d = d.withColumn("_in", fenced(fence_days)).withColumn("_in_p", fenced(product_fence_days))
    sku = d.groupBy(*SKU).agg(
        F.max(F.when(F.col("_in"), F.col("margin"))).alias("_peak"),
        F.max(F.when(F.col("_in_p"), F.col("margin"))).alias("_peak_p"),
        F.sum("nmv").alias("_nmv"),
    )
    sku = sku.withColumn("peak_margin", F.when(F.col("_peak") < 0, F.lit(floor_value)).otherwise(F.col("_peak")))
    pos = F.col("_peak_p") > 0
    prod = sku.groupBy("product_id").agg(
        div(F.sum(F.when(pos, F.col("_peak_p") * F.col("_nmv"))), F.sum(F.when(pos, F.col("_nmv")))).alias("_pp")
    ).select("product_id", F.least(F.col("_pp"), F.lit(product_cap)).alias("product_peak_margin"))
    return sku.join(prod, "product_id", "left").select(*SKU, "peak_margin", "product_peak_margin")


def weighted_quantiles(df: DataFrame, keys: list[str], x: str, w: str, ps: dict[str, float]) -> DataFrame:
    """Per group, the smallest ``x`` whose cumulative weight reaches ``p * sum(w)``
    (no interpolation, A6)."""
    win = Window.partitionBy(*keys).orderBy(F.col(x)).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("_cw", F.sum(w).over(win)).withColumn("_tw", F.sum(w).over(Window.partitionBy(*keys)))
    eps = 1e-12
    return d.groupBy(*keys).agg(
        *[F.min(F.when(F.col("_cw") >= p * F.col("_tw") - eps, F.col(x))).alias(name) for name, p in ps.items()],
        F.count(F.lit(1)).alias("n"),
    )


def _level_daily(daily: DataFrame, warehouses: DataFrame, level: str) -> tuple[DataFrame, list[str]]:
    if level == "warehouse":
        return daily, SKU
    d = daily.join(warehouses.select("warehouse_id", "region"), "warehouse_id")
    keys = ["product_id", "region"] if level == "region" else ["product_id"]
    g = d.groupBy(*keys, "day").agg(F.sum("nmv").alias("nmv"), F.sum("cogs").alias("cogs"))
    return g.withColumn("margin", div(F.col("nmv") - F.col("cogs"), F.col("nmv"))), keys


def margin_boundaries_from(daily: DataFrame, warehouses, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                           decay: float = 0.023, min_points: int = 5) -> DataFrame:
    """Decayed, IQR-cleaned lower, middle and upper margins at three levels.

    Weighted p10/p50/p90 of the days in ``as_of``'s calendar quarter when
    there are at least ``min_points`` of them, else p10/p50/p98 of the whole
    year; weights ``exp(-decay * age)``.  Levels: warehouse (SKU row),
    region (product and region) and global (product); region and global
    totals are taken from the daily sales before any warehouse mapping.
    """
    today = as_date(as_of)
    qn = (today.month - 1) // 3 + 1
    out = []
    for level in ("warehouse", "region", "global"):
        d, keys = _level_daily(daily, warehouses, level)
        d = d.filter(F.col("margin").isNotNull())
        d = iqr_fences(d, keys, "margin").filter(F.col("kept"))
        d = d.withColumn("_w", F.exp(-decay * F.datediff(day_lit(today), F.col("day"))))
        yq = weighted_quantiles(d, keys, "margin", "_w", {"y_lo": 0.10, "y_mid": 0.50, "y_hi": 0.98})
        qq = weighted_quantiles(d.filter(F.quarter("day") == qn), keys, "margin", "_w",
                                {"q_lo": 0.10, "q_mid": 0.50, "q_hi": 0.90}).withColumnRenamed("n", "qn")
        j = yq.join(qq, keys, "left").filter(F.col("n") >= min_points)
        use_q = F.coalesce(F.col("qn"), F.lit(0)) >= min_points

        def pick(a: str, b: str, use_q: Column = use_q) -> Column:
            return F.when(use_q, F.col(a)).otherwise(F.col(b))

        out.append(j.select(
            F.lit(level).alias("level"), "product_id",
            (F.col("warehouse_id") if "warehouse_id" in keys else F.lit(None).cast("bigint")).alias("warehouse_id"),
            (F.col("region") if "region" in keys else F.lit(None).cast("string")).alias("region"),
            pick("q_lo", "y_lo").alias("lower"), pick("q_mid", "y_mid").alias("middle"),
            pick("q_hi", "y_hi").alias("upper"), F.col("n").cast("bigint"),
            F.when(use_q, "quarter").otherwise("year").alias("basis"),
        ))
    return out[0].unionByName(out[1]).unionByName(out[2])


def year_of_daily_sales(order_lines, shop_orders, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Costed daily sales of the last year, computed once and cut from their lineage:
    three levels and two periods of boundaries read them, and the best margins."""
    return reliable_checkpoint(_daily_window(order_lines, shop_orders, costs, as_of=as_of, days=365))


def margin_boundaries(order_lines, shop_orders, costs, warehouses, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return margin_boundaries_from(year_of_daily_sales(order_lines, shop_orders, costs, as_of=as_of), warehouses, as_of=as_of)


def optimal_margin_from(daily: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = FEATURE_LOOKBACK_DAYS,
                        decay: float = 0.023, bin_width: float = 0.01) -> DataFrame:
    """The margin bin with the highest smoothed decayed profit per SKU row.

    Cleaned daily margins are binned by ``bin_width``; per bin the decayed
    profit ``(nmv - cogs) * exp(-decay * age)`` is summed, smoothed as a
    centred three-bin mean, and the best bin with at least two smoothed
    observations wins, revenue breaking ties.
    """
    today = as_date(as_of)
    d = daily.filter(F.col("margin").isNotNull() & (F.col("day") >= day_lit(today - _dt.timedelta(days=days))))
    d = iqr_fences(d, SKU, "margin").filter(F.col("kept"))
    d = d.withColumn("bin", F.floor(F.col("margin") / bin_width + 1e-9).cast("bigint"))
    d = d.withColumn("_p", (F.col("nmv") - F.col("cogs")) * F.exp(-decay * F.datediff(day_lit(today), F.col("day"))))
    bins = d.groupBy(*SKU, "bin").agg(F.sum("_p").alias("profit"), F.count(F.lit(1)).alias("obs"), F.sum("nmv").alias("nmv"))
    w = Window.partitionBy(*SKU).orderBy("bin").rowsBetween(-1, 1)
    bins = bins.withColumn("smoothed_profit", F.avg("profit").over(w)).withColumn("smoothed_obs", F.sum("obs").over(w))
    best = bins.filter(F.col("smoothed_obs") >= 2).groupBy(*SKU).agg(
        F.max_by(F.struct("bin", "smoothed_profit", "smoothed_obs"), F.struct("smoothed_profit", "nmv")).alias("b")
    )
    return best.select(*SKU, (F.col("b.bin") * bin_width).alias("optimal_margin"),
                       F.col("b.smoothed_profit").alias("smoothed_profit"),
                       F.col("b.smoothed_obs").cast("bigint").alias("observations"))


def optimal_margin(order_lines, shop_orders, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   days: int = FEATURE_LOOKBACK_DAYS) -> DataFrame:
    return optimal_margin_from(_daily_window(order_lines, shop_orders, costs, as_of=as_of, days=days), as_of=as_of, days=days)


TIER_STEPS = (0.0, 0.5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)


def tiers_from_bounds(lower: Column, optimal: Column, upper: Column) -> Column:
    """Eight margin tiers ``lo + k * step`` with ``lo = min(lower, optimal)`` and
    ``step = (upper - lo) / 4``."""
    lo = F.least(lower, F.coalesce(optimal, lower))
    step = (upper - lo) / 4.0
    return F.array(*[lo + F.lit(k) * step for k in TIER_STEPS])


def margin_tiers_from(boundaries: DataFrame, optimal: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Margin tiers per SKU row with warehouse → region → global fallback: a
    level is skipped when a bound is missing or both bounds are negative."""
    b = boundaries
    wh = b.filter(F.col("level") == "warehouse").select(*SKU, *[F.col(c).alias(f"w_{c}") for c in ("lower", "upper")])
    rg = b.filter(F.col("level") == "region").select("product_id", "region", *[F.col(c).alias(f"r_{c}") for c in ("lower", "upper")])
    gl = b.filter(F.col("level") == "global").select("product_id", *[F.col(c).alias(f"g_{c}") for c in ("lower", "upper")])
    base = b.filter(F.col("level") == "warehouse").select(*SKU).unionByName(optimal.select(*SKU)).distinct()
    base = base.join(warehouses.select("warehouse_id", "region"), "warehouse_id", "left")
    j = base.join(wh, SKU, "left").join(rg, ["product_id", "region"], "left").join(gl, "product_id", "left")
    j = j.join(optimal.select(*SKU, "optimal_margin"), SKU, "left")

    def ok(p: str) -> Column:
        lo, hi = F.col(f"{p}_lower"), F.col(f"{p}_upper")
        return lo.isNotNull() & hi.isNotNull() & ~((lo < 0) & (hi < 0))

    src = F.when(ok("w"), "warehouse").when(ok("r"), "region").when(ok("g"), "global")
    j = j.withColumn("tier_source", src).filter(F.col("tier_source").isNotNull())
    def pick(c: str) -> Column:
        src = F.col("tier_source")
        return F.when(src == "warehouse", F.col(f"w_{c}")).when(src == "region", F.col(f"r_{c}")).otherwise(F.col(f"g_{c}"))

    j = j.withColumn("lower", pick("lower")).withColumn("upper", pick("upper"))
    return j.select(*SKU, "lower", "upper", "optimal_margin", "tier_source",
                    tiers_from_bounds(F.col("lower"), F.col("optimal_margin"), F.col("upper")).alias("margin_tiers"))


def margin_tiers(order_lines, shop_orders, costs, warehouses, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    daily = year_of_daily_sales(order_lines, shop_orders, costs, as_of=as_of)
    return margin_tiers_from(margin_boundaries_from(daily, warehouses, as_of=as_of), optimal_margin_from(daily, as_of=as_of), warehouses)


# ---------------------------------------------------------------- entry points


def run_margin_volatility(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return margin_volatility(t.order_lines, t.shop_orders, t.costs, t.products)


def run_margin_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return margin_outlier_filter(t.order_lines, t.shop_orders, t.costs)


def run_peak_margin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return peak_margin(t.order_lines, t.shop_orders, t.costs)


def run_margin_boundaries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return margin_boundaries(t.order_lines, t.shop_orders, t.costs, t.warehouses)


def run_optimal_margin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return optimal_margin(t.order_lines, t.shop_orders, t.costs)


def run_margin_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return margin_tiers(t.order_lines, t.shop_orders, t.costs, t.warehouses)


# ---------------------------------------------------------------- plain SQL

_DAILY = f"""{valid_lines_cte()}, {costed_cte()},
daily AS (
  SELECT day, product_id, warehouse_id, sum(nmv) AS nmv, sum(cogs) AS cogs,
         CASE WHEN sum(nmv) <> 0 THEN (sum(nmv) - sum(cogs)) / sum(nmv) END AS margin
  FROM costed GROUP BY ALL
)"""

MARGIN_VOLATILITY_SQL = f"""
WITH {_DAILY},
d AS (SELECT d.*, p.brand, p.cat FROM daily d LEFT JOIN products p USING (product_id)
      WHERE d.day >= DATE '2026-06-30' - 90 AND d.day < DATE '2026-06-30' AND d.nmv > 0),
b AS (SELECT brand, stddev_samp(m) AS s_b FROM (
        SELECT brand, day, (sum(nmv) - sum(cogs)) / sum(nmv) AS m FROM d GROUP BY ALL) GROUP BY ALL),
c AS (SELECT cat, stddev_samp(m) AS s_c FROM (
        SELECT cat, day, (sum(nmv) - sum(cogs)) / sum(nmv) AS m FROM d GROUP BY ALL) GROUP BY ALL),
s AS (SELECT product_id, warehouse_id, first(brand) AS brand, first(cat) AS cat, avg(margin) AS mean_margin,
             stddev_samp(margin) AS s_p FROM d GROUP BY product_id, warehouse_id)
SELECT s.product_id, s.warehouse_id, s.mean_margin,
       0.6 * coalesce(s.s_p, 0) + 0.3 * coalesce(b.s_b, 0) + 0.1 * coalesce(c.s_c, 0) AS volatility
FROM s LEFT JOIN b ON s.brand IS NOT DISTINCT FROM b.brand LEFT JOIN c ON s.cat IS NOT DISTINCT FROM c.cat
"""

MARGIN_OUTLIER_FILTER_SQL = f"""
WITH {_DAILY},
d AS (SELECT * FROM daily WHERE day >= DATE '2026-06-30' - 120 AND day < DATE '2026-06-30' AND margin IS NOT NULL),
q AS (SELECT product_id, warehouse_id, quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.75) AS q3
      FROM d GROUP BY ALL)
SELECT d.product_id, d.warehouse_id, d.day, d.margin, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi,
       d.margin BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS kept
FROM d JOIN q USING (product_id, warehouse_id)
"""
