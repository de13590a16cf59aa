"""Competitor prices, market bands, positions and price ladders.

Competitor listings arrive as scraped rows; a mapped row carries the catalog
product it shows.  From them the jobs derive unit prices inside a cost band,
per product and region summaries, margin bands of brand peers, where our own
list prices sit against the market, and finally the price ladder: the sorted
list of prices a SKU row may take.

Every grouping key here is (product, region) or coarser.  Those groups are
small (a handful of sources and suppliers each), so exact percentiles are
cheap and computed with map-side partial aggregation; nothing is collected
to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, DEFAULT_TARGET_MARGIN
from ..functions import as_date, day_lit, div, percentiles, quarter_round, ts
from ..functions.sqltext import AS_OF_SQL, costs_cte, valid_lines_cte
from ..sources import Tables
from .costs import cost_as_of
from .prices import current_prices, target_margin_for
from .sales import daily_sku_sales

GROUP = ["product_id", "region", "source", "supplier"]
BAND_COLUMNS = ["p_min", "p25", "p50", "p75", "p_max"]

# Positions of a price against a five-number band, lowest first.
POSITIONS = ("Below Min", "At Min", "At 25th", "At 50th", "At 75th", "At Max", "Above Market")
NO_MARKET = "No Market Data"


def _wac_at(costs: DataFrame, as_of: _dt.datetime, col: str) -> DataFrame:
    return cost_as_of(costs, as_of=as_of).select("product_id", F.col(col))


def scraped_unit_prices(scraped_listings: DataFrame, costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                        days: int = 5, band: tuple[float, float] = (0.9, 1.6)) -> DataFrame:
    """Latest mapped competitor unit price per product, region, source and
    supplier, kept only inside ``band`` times the product's ``wac1``.

    The latest row is picked with ``max_by`` over (time, -price): a partial
    aggregate per group, so a hot product never needs a full sort.
    """
    s = scraped_listings.filter(
        F.col("mapped_product_id").isNotNull() & F.col("region").isNotNull()
        & (F.col("price") > 0) & (F.col("quantity") > 0)
        & (F.col("created_at") >= ts(as_of - _dt.timedelta(days=days))) & (F.col("created_at") < ts(as_of))
    ).select(
        F.col("mapped_product_id").alias("product_id"), "region", "source", "supplier", "created_at",
        (F.col("price") / F.col("quantity")).alias("unit_price"),
    )
    latest = s.groupBy(*GROUP).agg(
        F.max_by(F.struct("created_at", "unit_price"), F.struct(F.col("created_at"), -F.col("unit_price"))).alias("_p")
    ).select(*GROUP, F.col("_p.created_at").alias("observed_at"), F.col("_p.unit_price").alias("unit_price"))
    j = latest.join(_wac_at(costs, as_of, "wac1"), "product_id")
    lo, hi = band
    j = j.filter((F.col("wac1") > 0) & (F.col("unit_price") >= lo * F.col("wac1"))
                 & (F.col("unit_price") <= hi * F.col("wac1")))
    return j.select(*GROUP, "observed_at", F.round("unit_price", 2).alias("unit_price"), "wac1")


def competitor_price_bands_from(prices: DataFrame) -> DataFrame:
    """Five-number summary (linear percentiles) of unit prices per product and region."""
    return prices.groupBy("product_id", "region").agg(
        F.count("unit_price").alias("n"), percentiles("unit_price", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("_q")
    ).select("product_id", "region", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(BAND_COLUMNS)])


def competitor_price_bands(scraped_listings, costs, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return competitor_price_bands_from(scraped_unit_prices(scraped_listings, costs, as_of=as_of))


def _observed_margins(prices: DataFrame, costs: DataFrame, products: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Margin each observed competitor price implies over our ``wac_p``."""
    wac = _wac_at(costs, as_of, "wac_p").filter(F.col("wac_p") > 0)
    return prices.join(wac, "product_id").join(products.select("product_id", "brand", "cat"), "product_id").select(
        "product_id", "region", "brand", "cat",
        ((F.col("unit_price") - F.col("wac_p")) / F.col("unit_price")).alias("margin"),
    )


def brand_margin_bands(scraped_listings, costs, products, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Nine margin percentiles (p10..p90) per region, brand and category with
    more than two observed margins."""
    m = _observed_margins(scraped_unit_prices(scraped_listings, costs, as_of=as_of), costs, products, as_of)
    g = m.filter(F.col("brand").isNotNull()).groupBy("region", "brand", "cat").agg(
        F.count("margin").alias("n"), percentiles("margin", [k / 10 for k in range(1, 10)]).alias("margins")
    )
    return g.filter(F.col("n") > 2)


FALLBACK_PERCENTILES = (0.15, 0.25, 0.5, 0.75, 0.95)


def brand_fallback_prices(scraped_listings, costs, products, warehouses, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                          min_peers: int = 3) -> DataFrame:
    """Prices for products without competitor prices in a region, implied by
    the positive margins of their brand-category peers there.

    Products meet only the regions where their peer group qualifies, and the
    observed (product, region) pairs are removed by anti-join.
    """
    prices = scraped_unit_prices(scraped_listings, costs, as_of=as_of)
    m = _observed_margins(prices, costs, products, as_of).filter(F.col("margin") > 0)
    peers = m.filter(F.col("brand").isNotNull()).groupBy("brand", "cat", "region").agg(
        F.count("margin").alias("peer_count"), percentiles("margin", FALLBACK_PERCENTILES).alias("_m")
    ).filter(F.col("peer_count") >= min_peers)
    wac = _wac_at(costs, as_of, "wac_p").filter(F.col("wac_p") > 0)
    regions = warehouses.select("region").distinct()
    cand = products.filter(F.col("is_active") & F.col("brand").isNotNull()).select("product_id", "brand", "cat")
    # Joining on (brand, cat) reaches exactly the regions where the peer group
    # qualifies: at most one row per product and region, no product x region grid.
    j = cand.join(wac, "product_id").join(peers, ["brand", "cat"]).join(regions, "region", "left_semi")
    j = j.join(prices.select("product_id", "region").distinct(), ["product_id", "region"], "left_anti")
    return j.select(
        "product_id", "region",
        F.transform("_m", lambda x: F.col("wac_p") / (1 - x)).alias("prices"),
        "peer_count",
    )


def cohort_regions(warehouses: DataFrame) -> DataFrame:
    """Region of each cohort (its warehouses share one)."""
    return warehouses.groupBy("cohort_id").agg(F.min("region").alias("region"))


def position_of(u: Column) -> Column:
    """Position of a price against the band columns; first match wins."""
    return (
        F.when(F.col("p50").isNull(), F.lit(NO_MARKET))
        .when(u < F.col("p_min"), "Below Min")
        .when(u < F.col("p25"), "At Min")
        .when(u < F.col("p50"), "At 25th")
        .when(u < F.col("p75"), "At 50th")
        .when(u < F.col("p_max"), "At 75th")
        .when(u == F.col("p_max"), "At Max")
        .otherwise("Above Market")
    )


def price_position_from(prices: DataFrame, bands: DataFrame, warehouses: DataFrame) -> DataFrame:
    p = prices.join(F.broadcast(cohort_regions(warehouses)), "cohort_id").join(
        bands, ["product_id", "region"], "left"
    )
    return p.select(
        "cohort_id", "product_id", "region", "unit_price",
        position_of(F.col("unit_price")).alias("position"),
        div(F.col("unit_price"), F.col("p50")).alias("_r"),
    ).withColumn("gap_to_median", F.col("_r") - 1).drop("_r")


def price_position(price_lists, packs, scraped_listings, costs, warehouses, *,
                   as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Where each cohort's current unit price sits against its region's band."""
    return price_position_from(
        current_prices(price_lists, packs), competitor_price_bands(scraped_listings, costs, as_of=as_of), warehouses
    )


def market_position_mix(price_lists, packs, scraped_listings, costs, warehouses, order_lines, shop_orders, *,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Count, yesterday's revenue share and weighted margin of SKU rows at each
    market position, per region."""
    pos = price_position(price_lists, packs, scraped_listings, costs, warehouses, as_of=as_of)
    yday = as_date(as_of) - _dt.timedelta(days=1)
    sales = daily_sku_sales(order_lines, shop_orders, costs, as_of=as_of, lookback_days=1).filter(
        F.col("day") == day_lit(yday)
    ).join(F.broadcast(warehouses.select("warehouse_id", "cohort_id")), "warehouse_id")
    s = sales.groupBy("cohort_id", "product_id").agg(F.sum("nmv").alias("nmv"), F.sum("cogs").alias("cogs"))
    j = pos.join(s, ["cohort_id", "product_id"], "left")
    g = j.groupBy("region", "position").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("nmv"), F.lit(0.0)).alias("nmv"),
        F.coalesce(F.sum("cogs"), F.lit(0.0)).alias("cogs"),
    )
    region_nmv = F.sum("nmv").over(Window.partitionBy("region"))
    return g.select(
        "region", "position", "products", "nmv",
        F.when(region_nmv != 0, F.col("nmv") / region_nmv).alias("nmv_share"),
        div(F.col("nmv") - F.col("cogs"), F.col("nmv")).alias("margin"),
    )


# ---------------------------------------------------------------- ladders


def _margin_to_price(wac: Column, m: Column) -> Column:
    return wac / (1 - m)


def subdivide_margins(ms: Column, step: Column) -> Column:
    """Split every gap between adjacent sorted margins that is wider than
    ``step`` into ``ceil(gap / step)`` equal parts; the lower end of a split
    gap is floored at 0.  Works on the array, no explode."""
    n = F.size(ms)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))

    def pieces(i):
        lo = F.greatest(F.try_element_at(ms, i), F.lit(0.0))
        hi = F.try_element_at(ms, i + 1)
        parts = F.greatest(F.ceil((hi - lo) / step), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), parts - 1), lambda k: lo + k * (hi - lo) / parts)

    inner = F.flatten(F.transform(idx, pieces))
    return F.when(n >= 2, F.concat(F.array(F.array_min(ms)), inner, F.array(F.array_max(ms)))).otherwise(ms)


def market_ladder_build(scraped_listings, costs, products, packs, targets, warehouses, *,
                        as_of: _dt.datetime = DEFAULT_AS_OF, step_share: float = 0.3) -> DataFrame:
    """Per product and region, the sorted ladder of allowed unit prices.

    Observed competitor prices, else brand-peer fallback prices, turned into
    margins over current cost.  A single-price ladder gains +-1 and +-2 margin
    steps of ``step_share * tm`` inside (0, 0.99); observed ladders gain the
    target-margin price; gaps wider than one step are subdivided; prices are
    rounded to the 0.25 grid, de-duplicated and sorted.
    """
    wac = _wac_at(costs, as_of, "wac_p").filter(F.col("wac_p") > 0)
    obs = scraped_unit_prices(scraped_listings, costs, as_of=as_of).groupBy("product_id", "region").agg(
        F.array_distinct(F.collect_list("unit_price")).alias("prices"),
        F.countDistinct("source", "supplier").alias("sources"),
    ).withColumn("ladder_type", F.lit("market"))
    fb = brand_fallback_prices(scraped_listings, costs, products, warehouses, as_of=as_of).select(
        "product_id", "region", "prices", F.col("peer_count").alias("sources"), F.lit("brand").alias("ladder_type")
    )
    base = obs.unionByName(fb)
    live = packs.filter(F.col("deleted_at").isNull() | (F.col("deleted_at") > ts(as_of))).select("product_id").distinct()
    base = base.join(wac, "product_id").join(live, "product_id", "left_semi")
    base = base.join(products.select("product_id", "brand", "cat"), "product_id", "left")
    brand_tm, cat_tm = target_margin_for(targets, as_of=as_of)
    base = base.join(brand_tm, ["region", "brand", "cat"], "left").join(cat_tm, ["region", "cat"], "left")
    tm = F.coalesce(F.col("tm"), F.col("cat_tm"), F.lit(DEFAULT_TARGET_MARGIN))
    base = base.withColumn("tm", tm).withColumn("step", F.greatest(F.lit(step_share) * F.col("tm"), F.lit(0.001)))
    w = F.col("wac_p")
    margins = F.array_sort(F.array_distinct(F.transform("prices", lambda p: 1 - w / p)))
    base = base.withColumn("_m", margins)
    single = F.size("_m") == 1
    expanded = F.filter(
        F.transform(F.array(*[F.lit(float(k)) for k in (-2, -1, 0, 1, 2)]), lambda k: F.col("_m")[0] + k * F.col("step")),
        lambda m: (m > 0) & (m < 0.99),
    )
    with_target = F.when(
        F.col("ladder_type") == "market", F.concat(F.col("_m"), F.array(F.col("tm")))
    ).otherwise(F.col("_m"))
    base = base.withColumn("_m", F.array_sort(F.array_distinct(F.when(single, F.array_union(F.col("_m"), expanded)).otherwise(with_target))))
    base = base.withColumn("_m", F.filter(subdivide_margins(F.col("_m"), F.col("step")), lambda m: m < 0.99))
    ladder = F.array_sort(F.array_distinct(F.filter(
        F.transform("_m", lambda m: quarter_round(_margin_to_price(w, m))), lambda p: p > 0
    )))
    return base.select(
        "product_id", "region", F.col("wac_p").alias("wac"), "tm", "ladder_type",
        F.col("sources").cast("bigint").alias("sources"), ladder.alias("price_tiers"),
    ).filter(F.size("price_tiers") > 0)


def _array_quantile(arr: Column, p: float) -> Column:
    """Linear interpolation on a sorted array, as ``percentile`` does."""
    n = F.size(arr)
    pos = (n - 1) * F.lit(p)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.try_element_at(arr, lo + 1)
    b = F.try_element_at(arr, hi + 1)
    return a + (b - a) * (pos - lo)


def ladder_percentiles_from(ladders: DataFrame) -> DataFrame:
    """Minimum, quartiles and maximum of each ladder, and the margins at its
    ends over current cost; margins and prices in separate columns."""
    arr = F.col("price_tiers")
    return ladders.select(
        "product_id", "region", "wac",
        F.size(arr).alias("steps"),
        F.array_min(arr).alias("price_min"),
        _array_quantile(arr, 0.25).alias("price_p25"),
        _array_quantile(arr, 0.5).alias("price_p50"),
        _array_quantile(arr, 0.75).alias("price_p75"),
        F.array_max(arr).alias("price_max"),
        (1 - F.col("wac") / F.array_min(arr)).alias("margin_min"),
        (1 - F.col("wac") / F.array_max(arr)).alias("margin_max"),
    )


def ladder_percentiles(scraped_listings, costs, products, packs, targets, warehouses, *,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ladder_percentiles_from(
        market_ladder_build(scraped_listings, costs, products, packs, targets, warehouses, as_of=as_of)
    )


def effective_ladders_from(market: DataFrame, tiers: DataFrame, costs: DataFrame, warehouses: DataFrame, *,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per SKU row: the region's market ladder, else the SKU row's margin tiers
    in (0, 1) priced on current cost, else empty; with its source."""
    wh = F.broadcast(warehouses.select("warehouse_id", "region"))
    m = market.join(wh, "region").select("product_id", "warehouse_id", F.col("price_tiers").alias("_market"))
    wac = _wac_at(costs, as_of, "wac_p")
    t = tiers.select("product_id", "warehouse_id", "margin_tiers").join(wac, "product_id", "left")
    tier_prices = F.array_sort(F.array_distinct(F.transform(
        F.filter("margin_tiers", lambda x: (x > 0) & (x < 1)),
        lambda x: quarter_round(F.col("wac_p") / (1 - x)),
    )))
    t = t.withColumn("_tiers", F.when(F.col("wac_p") > 0, tier_prices))
    j = m.join(t, ["product_id", "warehouse_id"], "full")
    empty = F.array().cast("array<double>")
    has_m = F.coalesce(F.size("_market") > 0, F.lit(False))
    has_t = F.coalesce(F.size("_tiers") > 0, F.lit(False))
    return j.select(
        "product_id", "warehouse_id",
        F.when(has_m, F.col("_market")).when(has_t, F.col("_tiers")).otherwise(empty).alias("price_tiers"),
        F.when(has_m, "market").when(has_t, "margin_tiers").otherwise("none").alias("ladder_source"),
    )


def effective_ladders(scraped_listings, costs, products, packs, targets, warehouses, order_lines, shop_orders, *,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from .margin import margin_tiers

    market = market_ladder_build(scraped_listings, costs, products, packs, targets, warehouses, as_of=as_of)
    tiers = margin_tiers(order_lines, shop_orders, costs, warehouses, as_of=as_of)
    return effective_ladders_from(market, tiers, costs, warehouses, as_of=as_of)


# ---------------------------------------------------------------- signals and robust bands


def daily_market_medians(scraped_listings: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                         days: int = 60) -> DataFrame:
    """Median mapped unit price per product, region and day (exact repeats
    once, outliers removed by median deviation)."""
    s = scraped_listings.filter(
        F.col("mapped_product_id").isNotNull() & F.col("region").isNotNull()
        & (F.col("price") > 0) & (F.col("quantity") > 0)
        & (F.col("created_at") >= ts(as_of - _dt.timedelta(days=days))) & (F.col("created_at") < ts(as_of))
    ).distinct().select(
        F.col("mapped_product_id").alias("product_id"), "region", F.to_date("created_at").alias("day"),
        (F.col("price") / F.col("quantity")).alias("unit_price"),
    )
    # Mis-keyed prices (a pack price read as a unit price and the like) are
    # removed against the product-region's own spread before taking medians.
    s = mad_keep(s, ["product_id", "region"], "unit_price")
    return s.groupBy("product_id", "region", "day").agg(
        F.median("unit_price").alias("price"), F.count(F.lit(1)).alias("listings")
    )


def market_signals(scraped_listings: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 60,
                   min_points: int = 5) -> DataFrame:
    """Trend, momentum, support and resistance from daily market medians.

    Row-based moving averages over the daily series (7, 14, 30 points);
    the latest point per product and region with at least ``min_points``.
    """
    d = daily_market_medians(scraped_listings, as_of=as_of, days=days)
    key = ["product_id", "region"]
    w = Window.partitionBy(*key).orderBy("day")

    def sma(n):
        return F.avg("price").over(w.rowsBetween(-(n - 1), 0))

    d = d.select(
        *key, "day", "price",
        sma(7).alias("sma7"), sma(14).alias("sma14"), sma(30).alias("sma30"),
        F.lag("price", 1).over(w).alias("_prev"), F.lag("price", 7).over(w).alias("_prev7"),
        F.row_number().over(w).alias("points"),
        F.min("price").over(w.rowsBetween(-29, 0)).alias("support"),
        F.max("price").over(w.rowsBetween(-29, 0)).alias("resistance"),
        F.stddev_samp("price").over(w.rowsBetween(-29, 0)).alias("_sd"),
        F.avg("price").over(w.rowsBetween(-29, 0)).alias("_mean"),
    )
    d = d.withColumn("_up", (F.col("price") > F.col("_prev")).cast("int")).withColumn(
        "_down", (F.col("price") < F.col("_prev")).cast("int")
    )
    d = d.withColumn("up_days", F.sum("_up").over(w.rowsBetween(-29, 0))).withColumn(
        "down_days", F.sum("_down").over(w.rowsBetween(-29, 0))
    )
    latest = d.groupBy(*key).agg(F.max_by(F.struct(*[c for c in d.columns if c not in key]), "day").alias("r")).select(*key, "r.*")
    latest = latest.filter(F.col("points") >= min_points)
    p, s7, s14, s30 = F.col("price"), F.col("sma7"), F.col("sma14"), F.col("sma30")
    # The week's drift from the month, in units of the usual daily spread (0.5% of the price at least).
    drift = (s7 - s30) / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), 0.005 * s30)
    size = F.when(F.abs(drift) >= 1.0, "Strong ").when(F.abs(drift) >= 0.4, "").otherwise("Weak ")
    trend = (
        F.when(F.col("points") < 7, "Insufficient Data")
        .when(F.abs(drift) < 0.1, "Sideways")
        .otherwise(F.concat(size, F.when(drift > 0, "Uptrend").otherwise("Downtrend")))
    )
    change7 = div(p - F.col("_prev7"), F.col("_prev7"))
    momentum = (
        F.when(change7.isNull(), "Flat")
        .when(change7 > 0.05, "Strong Up").when(change7 > 0.01, "Up")
        .when(change7 < -0.05, "Strong Down").when(change7 < -0.01, "Down")
        .otherwise("Flat")
    )
    rng = F.col("resistance") - F.col("support")
    return latest.select(
        *key, F.col("day").alias("as_of_day"), "price", "sma7", "sma14", "sma30",
        F.col("points").cast("bigint").alias("points"),
        change7.alias("change_7"), trend.alias("trend"), momentum.alias("momentum"),
        "support", "resistance",
        F.when(rng > 0, (p - F.col("support")) / rng).otherwise(F.lit(0.5)).alias("range_position"),
        div(F.col("_sd"), F.col("_mean")).alias("volatility"),
        F.col("up_days").cast("bigint").alias("up_days"), F.col("down_days").cast("bigint").alias("down_days"),
    )


def mad_keep(df: DataFrame, keys: list[str], col: str, k: float = 3.0) -> DataFrame:
    """Keep rows within ``k`` scaled median absolute deviations of their group's
    median.  Two small aggregates joined back on the group key.  A group of under
    three values, or whose deviation is 0 because most values are equal, has no
    scale to judge by and keeps all its rows."""
    med = df.groupBy(*keys).agg(F.median(col).alias("_med"), F.count(col).alias("_n"))
    d = df.join(med, keys)
    mad = d.groupBy(*keys).agg(F.median(F.abs(F.col(col) - F.col("_med"))).alias("_mad"))
    d = d.join(mad, keys)
    keep = F.abs(F.col(col) - F.col("_med")) <= F.lit(k) * F.lit(1.4826) * F.col("_mad")
    return d.filter(keep | (F.col("_mad") == 0) | (F.col("_n") < 3)).drop("_med", "_mad", "_n")


def robust_market_band(scraped_listings: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 30,
                       recent_days: int = 5, min_prices: int = 3, k: float = 3.0) -> DataFrame:
    """Marketplace band per product and region after median-deviation cleaning
    of the listing value (ticket size), the listed quantity (order limit) and
    the unit price, in turn: p10..p90, the modal price, and value-weighted
    mean prices over the whole window and the recent days."""
    key = ["product_id", "region"]
    s = scraped_listings.filter(
        F.col("mapped_product_id").isNotNull() & F.col("region").isNotNull()
        & (F.col("price") > 0) & (F.col("quantity") > 0)
        & (F.col("created_at") >= ts(as_of - _dt.timedelta(days=days))) & (F.col("created_at") < ts(as_of))
    ).distinct().select(
        F.col("mapped_product_id").alias("product_id"), "region", "created_at", "price", "quantity",
        (F.col("price") / F.col("quantity")).alias("unit_price"),
    )
    for c in ("price", "quantity", "unit_price"):
        s = mad_keep(s, key, c, k)
    recent = F.col("created_at") >= ts(as_of - _dt.timedelta(days=recent_days))
    g = s.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        percentiles("unit_price", [0.1, 0.25, 0.5, 0.75, 0.9]).alias("_q"),
        F.mode(F.round("unit_price", 1)).alias("mode_price"),
        div(F.sum(F.col("unit_price") * F.col("price")), F.sum("price")).alias("weighted_price"),
        div(F.sum(F.when(recent, F.col("unit_price") * F.col("price"))), F.sum(F.when(recent, F.col("price")))).alias(
            "weighted_price_recent"
        ),
    ).filter(F.col("n") >= min_prices)
    names = ["p10", "p25", "p50", "p75", "p90"]
    return g.select(*key, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(names)], "mode_price",
                    "weighted_price", "weighted_price_recent")


def consensus_band(scraped_listings: DataFrame, costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                   min_coverage: int = 2, sigma: float = 10.0) -> DataFrame:
    """One margin band per product and region from every competitor source.

    Each source contributes its latest in-band prices; a source covers a
    product-region when it has at least one price.  With ``min_coverage``
    sources the prices within ``sigma`` deviations of the mean margin and
    above ``0.9 * wac`` form a five-number band, widened on each side by the
    mean step between sorted prices, and expressed as margins over ``wac_p``.
    """
    key = ["product_id", "region"]
    p = scraped_unit_prices(scraped_listings, costs, as_of=as_of)
    wac = _wac_at(costs, as_of, "wac_p").filter(F.col("wac_p") > 0)
    p = p.join(wac, "product_id").withColumn("margin", 1 - F.col("wac_p") / F.col("unit_price"))
    stats = p.groupBy(*key).agg(
        F.countDistinct("source").alias("coverage"), F.avg("margin").alias("_mm"),
        F.coalesce(F.stddev_samp("margin"), F.lit(0.0)).alias("_ms"),
    )
    p = p.join(stats.filter(F.col("coverage") >= min_coverage), key)
    p = p.filter((F.abs(F.col("margin") - F.col("_mm")) <= sigma * F.col("_ms") + 1e-12)
                 & (F.col("unit_price") >= 0.9 * F.col("wac_p")))
    g = p.groupBy(*key, "wac_p", "coverage").agg(
        F.count(F.lit(1)).alias("n"),
        percentiles("unit_price", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("_q"),
        F.array_sort(F.collect_set("unit_price")).alias("_s"),
    )
    step = F.when(F.size("_s") > 1, (F.array_max("_s") - F.array_min("_s")) / (F.size("_s") - 1)).otherwise(F.lit(0.0))
    g = g.withColumn("_step", step)
    prices = [F.col("_q")[0] - F.col("_step"), F.col("_q")[1], F.col("_q")[2], F.col("_q")[3], F.col("_q")[4] + F.col("_step")]
    names = ["margin_min", "margin_p25", "margin_p50", "margin_p75", "margin_max"]
    return g.select(
        *key, "coverage", "n", F.col("wac_p").alias("wac"),
        *[F.when(pc > 0, 1 - F.col("wac_p") / pc).alias(nm) for pc, nm in zip(prices, names)],
    )


# ---------------------------------------------------------------- revenue by position


def revenue_by_position(order_lines, shop_orders, scraped_listings, costs, products, warehouses, *,
                        as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 30, cap: float = 5.0) -> DataFrame:
    """Mean daily revenue of each product at each market position over the
    ``days`` full days before today.

    Each day's realised unit price (revenue over units, per product and
    region) is placed on the region's competitor band.  Positions a product
    never visited are filled from its brand-category index (mean revenue at
    that position over the mean across positions, over the group's products)
    times the product's own mean daily revenue, capped at ``cap`` times it.
    Also marks the product's top-half and bottom-quartile positions.
    """
    today = as_date(as_of)
    bands = competitor_price_bands(scraped_listings, costs, as_of=as_of)
    daily = daily_sku_sales(order_lines, shop_orders, costs, as_of=as_of, lookback_days=days).filter(
        (F.col("day") >= day_lit(today - _dt.timedelta(days=days))) & (F.col("day") < day_lit(today))
    ).join(F.broadcast(warehouses.select("warehouse_id", "region")), "warehouse_id")
    d = daily.groupBy("product_id", "region", "day").agg(F.sum("nmv").alias("nmv"), F.sum("units").alias("units"))
    d = d.join(bands, ["product_id", "region"]).withColumn("position", position_of(div(F.col("nmv"), F.col("units"))))
    own = d.groupBy("product_id", "position").agg(
        F.avg("nmv").alias("own_nmv"), F.count(F.lit(1)).alias("days_seen")
    )
    level = d.groupBy("product_id").agg(F.avg("nmv").alias("level"))
    pr = products.select("product_id", "brand", "cat")
    idx = own.join(level, "product_id").join(pr, "product_id").withColumn("_r", div(F.col("own_nmv"), F.col("level")))
    index = idx.groupBy("brand", "cat", "position").agg(F.avg("_r").alias("group_index"))
    grid = level.join(pr, "product_id").withColumn(
        "position", F.explode(F.array(*[F.lit(p) for p in POSITIONS]))
    )
    j = grid.join(own, ["product_id", "position"], "left").join(index, ["brand", "cat", "position"], "left")
    est = F.least(F.col("group_index") * F.col("level"), F.lit(cap) * F.col("level"))
    j = j.select(
        "product_id", "position", "level", "own_nmv",
        F.coalesce(F.col("own_nmv"), est).alias("expected_nmv"),
        F.when(F.col("own_nmv").isNotNull(), "own").when(est.isNotNull(), "index").otherwise("none").alias("basis"),
        F.coalesce(F.col("days_seen"), F.lit(0)).cast("bigint").alias("days_seen"),
    )
    w = Window.partitionBy("product_id")
    pr_rank = F.percent_rank().over(w.orderBy(F.col("expected_nmv").desc_nulls_last(), "position"))
    return j.withColumn("_pr", pr_rank).select(
        "product_id", "position", "level", "own_nmv", "expected_nmv", "basis", "days_seen",
        (F.col("expected_nmv").isNotNull() & (F.col("_pr") <= 0.5)).alias("top_half"),
        (F.col("expected_nmv").isNotNull() & (F.col("_pr") >= 0.75)).alias("bottom_quartile"),
    )


# ---------------------------------------------------------------- entry points


def run_scraped_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return scraped_unit_prices(t.scraped_listings, t.costs)


def run_competitor_price_bands(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return competitor_price_bands(t.scraped_listings, t.costs)


def run_brand_margin_bands(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_margin_bands(t.scraped_listings, t.costs, t.products)


def run_brand_fallback_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_fallback_prices(t.scraped_listings, t.costs, t.products, t.warehouses)


def run_price_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_position(t.price_lists, t.packs, t.scraped_listings, t.costs, t.warehouses)


def run_market_position_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market_position_mix(t.price_lists, t.packs, t.scraped_listings, t.costs, t.warehouses,
                               t.order_lines, t.shop_orders)


def run_market_ladder_build(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market_ladder_build(t.scraped_listings, t.costs, t.products, t.packs, t.targets, t.warehouses)


def run_ladder_percentiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ladder_percentiles(t.scraped_listings, t.costs, t.products, t.packs, t.targets, t.warehouses)


def run_effective_ladders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return effective_ladders(t.scraped_listings, t.costs, t.products, t.packs, t.targets, t.warehouses,
                             t.order_lines, t.shop_orders)


def run_market_signals(spark: SparkSession, root: str) -> DataFrame:
    return market_signals(Tables(spark, root).scraped_listings)


def run_robust_market_band(spark: SparkSession, root: str) -> DataFrame:
    return robust_market_band(Tables(spark, root).scraped_listings)


def run_consensus_band(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return consensus_band(t.scraped_listings, t.costs)


def run_revenue_by_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_position(t.order_lines, t.shop_orders, t.scraped_listings, t.costs, t.products, t.warehouses)


# ---------------------------------------------------------------- plain SQL

_UNIT_PRICES = f"""{costs_cte()},
s AS (SELECT DISTINCT * FROM scraped_listings
      WHERE mapped_product_id IS NOT NULL AND region IS NOT NULL AND price > 0 AND quantity > 0
        AND created_at >= {AS_OF_SQL} - INTERVAL 5 DAY AND created_at < {AS_OF_SQL}),
r AS (SELECT mapped_product_id AS product_id, region, source, supplier, created_at, price / quantity AS up,
             row_number() OVER (PARTITION BY mapped_product_id, region, source, supplier
                                ORDER BY CAST(created_at AS DATE) DESC, created_at DESC, price / quantity) AS rn
      FROM s),
w1 AS (SELECT product_id, wac1, wac_p FROM ncosts
       WHERE from_at <= {AS_OF_SQL} AND (to_at IS NULL OR {AS_OF_SQL} < to_at)),
sup AS (SELECT r.product_id, r.region, r.source, r.supplier, r.created_at AS observed_at,
               round(r.up, 2) AS unit_price, w1.wac1
        FROM r JOIN w1 USING (product_id)
        WHERE rn = 1 AND w1.wac1 > 0 AND r.up >= 0.9 * w1.wac1 AND r.up <= 1.6 * w1.wac1)"""

SCRAPED_UNIT_PRICES_SQL = f"WITH {_UNIT_PRICES} SELECT * FROM sup"

COMPETITOR_PRICE_BANDS_SQL = f"""WITH {_UNIT_PRICES}
SELECT product_id, region, count(*) AS n, quantile_cont(unit_price, 0) AS p_min,
       quantile_cont(unit_price, 0.25) AS p25, quantile_cont(unit_price, 0.5) AS p50,
       quantile_cont(unit_price, 0.75) AS p75, quantile_cont(unit_price, 1) AS p_max
FROM sup GROUP BY ALL"""

_MARGINS = f"""{_UNIT_PRICES},
om AS (SELECT sup.product_id, sup.region, p.brand, p.cat, (sup.unit_price - w1.wac_p) / sup.unit_price AS margin
       FROM sup JOIN w1 USING (product_id) JOIN products p USING (product_id) WHERE w1.wac_p > 0)"""

BRAND_MARGIN_BANDS_SQL = f"""WITH {_MARGINS}
SELECT region, brand, cat, count(*) AS n,
       quantile_cont(margin, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS margins
FROM om WHERE brand IS NOT NULL GROUP BY ALL HAVING count(*) > 2"""

BRAND_FALLBACK_PRICES_SQL = f"""WITH {_MARGINS},
peers AS (SELECT brand, cat, region, count(*) AS peer_count,
                 quantile_cont(margin, [0.15, 0.25, 0.5, 0.75, 0.95]) AS m
          FROM om WHERE margin > 0 AND brand IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
cand AS (SELECT p.product_id, p.brand, p.cat, r.region, w1.wac_p
         FROM products p JOIN w1 USING (product_id) CROSS JOIN (SELECT DISTINCT region FROM warehouses) r
         WHERE p.is_active AND p.brand IS NOT NULL AND w1.wac_p > 0
           AND NOT EXISTS (SELECT 1 FROM sup WHERE sup.product_id = p.product_id AND sup.region = r.region))
SELECT c.product_id, c.region, list_transform(pe.m, lambda x: c.wac_p / (1 - x)) AS prices, pe.peer_count
FROM cand c JOIN peers pe USING (brand, cat, region)"""

_POSITION = f"""{_UNIT_PRICES},
bands AS (SELECT product_id, region, quantile_cont(unit_price, 0) AS p_min, quantile_cont(unit_price, 0.25) AS p25,
                 quantile_cont(unit_price, 0.5) AS p50, quantile_cont(unit_price, 0.75) AS p75,
                 quantile_cont(unit_price, 1) AS p_max FROM sup GROUP BY ALL),
pk AS (SELECT DISTINCT ON (pack_id) * FROM packs),
pl AS (SELECT l.cohort_id, l.product_id, l.is_customized, l.price / pk.buc AS unit
       FROM price_lists l JOIN pk USING (pack_id) WHERE l.price > 0),
cp AS (SELECT cohort_id, product_id,
              CASE WHEN coalesce(bool_or(is_customized), false) THEN avg(unit) FILTER (WHERE is_customized)
                   ELSE avg(unit) END AS unit_price FROM pl GROUP BY ALL),
cr AS (SELECT cohort_id, min(region) AS region FROM warehouses GROUP BY ALL),
pos AS (SELECT cp.cohort_id, cp.product_id, cr.region, cp.unit_price,
               CASE WHEN b.p50 IS NULL THEN 'No Market Data' WHEN unit_price < p_min THEN 'Below Min'
                    WHEN unit_price < p25 THEN 'At Min' WHEN unit_price < p50 THEN 'At 25th'
                    WHEN unit_price < p75 THEN 'At 50th' WHEN unit_price < p_max THEN 'At 75th'
                    WHEN unit_price = p_max THEN 'At Max' ELSE 'Above Market' END AS position,
               unit_price / nullif(b.p50, 0) - 1 AS gap_to_median
        FROM cp JOIN cr USING (cohort_id) LEFT JOIN bands b USING (product_id, region))"""

PRICE_POSITION_SQL = f"WITH {_POSITION} SELECT * FROM pos"

MARKET_POSITION_MIX_SQL = f"""WITH {_POSITION}, {valid_lines_cte(lookback_days=1)},
costed AS (SELECT v.*, v.units * coalesce(c.wac_p, 0) AS cogs FROM valid v LEFT JOIN ncosts c
           ON c.product_id = v.product_id AND c.from_at <= v.created_at AND (c.to_at IS NULL OR v.created_at < c.to_at)),
ys AS (SELECT w.cohort_id, c.product_id, sum(c.nmv) AS nmv, sum(c.cogs) AS cogs
       FROM costed c JOIN warehouses w USING (warehouse_id) WHERE c.day = DATE '2026-06-29' GROUP BY ALL),
g AS (SELECT pos.region, pos.position, count(*) AS products, coalesce(sum(ys.nmv), 0) AS nmv,
             coalesce(sum(ys.cogs), 0) AS cogs
      FROM pos LEFT JOIN ys USING (cohort_id, product_id) GROUP BY ALL)
SELECT region, position, products, nmv, nmv / nullif(sum(nmv) OVER (PARTITION BY region), 0) AS nmv_share,
       (nmv - cogs) / nullif(nmv, 0) AS margin FROM g"""
