"""Competitor prices beyond scraped listings: marketplace sellers, regions that
lend each other prices, product groups that share them, and the bulk price
raises that follow from them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS
from ..functions import day_lit, percentiles, quarter_round, ts
from ..session import reliable_checkpoint
from ..sources import Tables
from .costs import cost_as_of
from .demand import abc_classes, unique_packs
from .market import cohort_regions, competitor_price_bands, scraped_unit_prices
from .prices import current_prices
from .sales import valid_lines

PLACE = ["product_id", "region"]

# Regions whose prices stand in for a region without any, nearest first.
REGION_FALLBACKS = {
    "Cairo": ("Giza",),
    "Giza": ("Cairo",),
    "Delta": ("Coast", "Cairo"),
    "Coast": ("Delta", "Cairo", "Giza"),
    "Upper": ("Cairo", "Giza"),
}


def _fences(fits: DataFrame, col: str) -> DataFrame:
    """``fits`` with the 25th percentile of ``col`` in its place (``_low``) and the
    distance to the 85th (``_width``)."""
    q = fits.groupBy(*PLACE).agg(percentiles(col, [0.25, 0.85]).alias("_q"))
    return fits.join(q.select(*PLACE, F.col("_q")[0].alias("_low"), (F.col("_q")[1] - F.col("_q")[0]).alias("_width")), PLACE)


def marketplace_prices(market_listings: DataFrame, packs: DataFrame, costs: DataFrame, *,
                       as_of: _dt.datetime = DEFAULT_AS_OF, max_gap_pct: float = 40.0) -> DataFrame:
    """Unit prices of live marketplace listings.

    A listing does not name its pack, so it is read as every pack size of the
    product whose cost lies within ``max_gap_pct`` percent of the price.
    Sellers with an unusual smallest order value, then those with an unusually
    low quantity limit, are left out per product and region.
    """
    live = market_listings.filter(
        (F.col("source") == "marketplace") & F.col("is_active") & (F.col("available") > 0) & F.col("price").isNotNull()
        & F.col("region").isNotNull()).select("listing_id", *PLACE, "price", "min_ticket", "max_per_order")
    wac = cost_as_of(costs, as_of=as_of).filter(F.col("wac4") > 0).select("product_id", "wac4")
    sizes = packs.filter(F.col("buc") > 0).select("product_id", "buc").distinct()
    gap = F.round(100 * (F.col("price") / (F.col("buc") * F.col("wac4")) - 1), 2)
    fits = live.join(wac, "product_id").join(sizes, "product_id").filter(gap.between(-max_gap_pct, max_gap_pct))
    low, width = F.col("_low"), F.col("_width")
    usual = _fences(fits, "min_ticket").filter(
        F.col("min_ticket").between(low - 1.5 * width, low + width + 3 * width)).drop("_low", "_width")
    usual = _fences(usual, "max_per_order").filter(F.col("max_per_order") >= low - 1.5 * width)
    return usual.select("listing_id", "buc", *PLACE, (F.col("price") / F.col("buc")).alias("unit_price"))


def regional_market_prices(scraped_listings: DataFrame, costs: DataFrame, market_listings: DataFrame, packs: DataFrame, *,
                           as_of: _dt.datetime = DEFAULT_AS_OF, fallbacks: dict[str, tuple[str, ...]] = REGION_FALLBACKS,
                           band: tuple[float, float] = (0.9, 1.6)) -> DataFrame:
    """All competitor unit prices that serve a product in a region: its own, or
    else all of the nearest fallback region that has some of its own.  Prices
    outside ``band`` times the cost are left out afterwards."""
    seen = scraped_unit_prices(scraped_listings, costs, as_of=as_of).select(*PLACE, "source", "unit_price").unionByName(
        marketplace_prices(market_listings, packs, costs, as_of=as_of).select(
            *PLACE, F.lit("marketplace").alias("source"), "unit_price"))
    own = seen.select(*PLACE).distinct()
    wac = cost_as_of(costs, as_of=as_of).select("product_id", "wac_p")
    served = seen.withColumn("borrowed_from", F.lit(None).cast("string"))
    ways = [F.struct(F.lit(region).alias("region"), F.lit(lender).alias("lender"), F.lit(i).alias("place"))
            for region, lenders in fallbacks.items() for i, lender in enumerate(lenders)]
    if ways:
        offers = own.select("product_id", F.col("region").alias("has"), F.explode(F.array(*ways)).alias("w")).filter(
            F.col("has") == F.col("w.lender")).select("product_id", "w.*")
        loans = offers.join(own, PLACE, "left_anti").groupBy(*PLACE).agg(F.min_by("lender", "place").alias("borrowed_from"))
        lent = seen.withColumnRenamed("region", "borrowed_from").join(loans, ["product_id", "borrowed_from"])
        served = served.unionByName(lent.select(*served.columns))
    return served.join(wac, "product_id").filter(
        F.col("unit_price").between(band[0] * F.col("wac_p"), band[1] * F.col("wac_p"))).select(
        *PLACE, "source", "unit_price", "borrowed_from")


def share_group_prices(prices: DataFrame, product_settings: DataFrame, costs: DataFrame, *,
                       as_of: _dt.datetime = DEFAULT_AS_OF, band: tuple[float, float] = (0.9, 1.6)) -> DataFrame:
    """Distinct ``prices`` (product_id, region, unit_price) of each product, and
    those it lacks of the other members of its groups where they fit its own
    cost.  Received prices are not passed on."""
    own = reliable_checkpoint(prices.select(*PLACE, "unit_price").distinct())
    members = product_settings.select("product_id", F.explode("group_ids").alias("group_id")).distinct()
    group = own.join(members, "product_id").select("group_id", "region", "unit_price").distinct()
    wac = cost_as_of(costs, as_of=as_of).select("product_id", "wac_p")
    got = group.join(members.join(wac, "product_id"), "group_id").filter(
        F.col("unit_price").between(band[0] * F.col("wac_p"), band[1] * F.col("wac_p"))).select(*own.columns).distinct()
    got = got.join(own, own.columns, "left_anti")
    return own.withColumn("shared", F.lit(False)).unionByName(got.withColumn("shared", F.lit(True)))


BANDS = ["market_min", "market_mode", "market_max", "scraped_min", "scraped_p25", "scraped_p50", "scraped_p75", "scraped_max"]


def fill_from_group(bands: DataFrame, members: DataFrame, weights: DataFrame, columns: list[str]) -> DataFrame:
    """``bands`` (product_id, region, columns) with each missing value taken from the
    product's group: the weighted median of the members' own values in the region.

    ``members`` (product_id, group_id), ``weights`` (product_id, region, weight).
    Where all weights are 0 they count the same; of several groups the smallest id
    with a value serves. Products without a row get one if anything can be filled.
    ``filled`` is the number of values filled.
    """
    long = bands.select(*PLACE, F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns))).alias("v"))
    known = long.select(*PLACE, "v.*").filter("value is not null").join(members, "product_id").join(weights, PLACE, "left")
    # Equal values of a group weigh together, so that groups stay small however many members share a price.
    at = known.groupBy("group_id", "region", "name", "value").agg(
        F.sum(F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))).alias("weight"), F.count("*").alias("members"))
    group = Window.partitionBy("group_id", "region", "name")
    weight = F.when(F.sum("weight").over(group) > 0, F.col("weight")).otherwise(F.col("members"))
    up_to = F.sum("w").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    medians = at.withColumn("w", weight).withColumn("up_to", up_to).withColumn("total", F.sum("w").over(group)).filter(
        2 * F.col("up_to") >= F.col("total") * (1 - 1e-12)).groupBy("group_id", "region", "name").agg(F.min("value").alias("value"))
    offered = medians.join(members, "group_id").groupBy(*PLACE, "name").agg(F.min_by("value", "group_id").alias("value"))
    wide = offered.groupBy(*PLACE).pivot("name", columns).agg(F.first("value")).select(*PLACE, *(F.col(c).alias(f"_{c}") for c in columns))
    return bands.join(wide, PLACE, "full").select(
        *PLACE, *(F.coalesce(c, f"_{c}").alias(c) for c in columns),
        sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in columns).alias("filled"))


def source_price_bands(prices: DataFrame, product_settings: DataFrame, order_lines: DataFrame, shop_orders: DataFrame,
                       warehouses: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = FEATURE_LOOKBACK_DAYS) -> DataFrame:
    """Price band of the marketplace and of scraped sources per product and region,
    gaps filled from the product's group, weighted by its members' sales there.

    ``prices`` are those of :func:`regional_market_prices`."""
    shop = F.col("source") == "marketplace"
    price = F.col("unit_price")
    counts = prices.filter(shop).groupBy(*PLACE, "unit_price").count().groupBy(*PLACE).agg(
        F.min("unit_price").alias("market_min"), F.max_by("unit_price", F.struct("count", (-price).alias("less"))).alias("market_mode"),
        F.max("unit_price").alias("market_max"))
    scraped = prices.filter(~shop).groupBy(*PLACE).agg(percentiles("unit_price", [0, 0.25, 0.5, 0.75, 1]).alias("q")).select(
        *PLACE, *(F.col("q")[i].alias(c) for i, c in enumerate(BANDS[3:])))
    bands = reliable_checkpoint(counts.join(scraped, PLACE, "full").select(*PLACE, *BANDS))
    members = product_settings.select("product_id", F.explode("group_ids").alias("group_id")).dropna().distinct()
    regions = F.broadcast(warehouses.select("warehouse_id", "region").dropDuplicates(["warehouse_id"]))
    sold = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=days).filter(F.col("day") < day_lit(as_of))
    weights = sold.join(regions, "warehouse_id").groupBy(*PLACE).agg(F.sum("nmv").alias("weight"))
    return fill_from_group(bands, members, weights, BANDS)


def set_minimums(product_settings: DataFrame, costs: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF,
                 early_days: int = 7, max_over_cost: float = 1.5) -> DataFrame:
    """(product_id, region, minimum): the latest undeleted commercial minimum since
    the month began, or the month before in its first days, unless far over cost."""
    first = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    if as_of.day < early_days:
        first = (first - _dt.timedelta(days=1)).replace(day=1)
    m = product_settings.select("product_id", F.explode("minimum_prices").alias("m")).select("product_id", "m.*").filter(
        F.col("deleted_at").isNull() & (F.col("created_at") >= ts(first)) & (F.col("created_at") < ts(as_of)))
    last = m.groupBy(*PLACE).agg(F.max_by("min_price", F.struct("created_at", "min_price")).alias("minimum"))
    return last.join(cost_as_of(costs, as_of=as_of).select("product_id", "wac1"), "product_id").filter(
        F.col("minimum") < max_over_cost * F.col("wac1")).select(*PLACE, "minimum")


def align_prices(price_lists: DataFrame, packs: DataFrame, warehouses: DataFrame, product_settings: DataFrame,
                 costs: DataFrame, scraped_listings: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, *,
                 as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bulk raises: packs priced under the commercial minimum, and products below
    the whole market, which go to the market percentile of their sales class
    (the lowest that a warehouse of the cohort asks for)."""
    regions = F.broadcast(cohort_regions(warehouses))
    sizes = unique_packs(packs).select("pack_id", "product_id", "buc", "deleted_at")
    listed = price_lists.dropDuplicates(["cohort_id", "pack_id"]).select("cohort_id", "pack_id", F.col("price").alias("old_price"))
    floor = F.col("minimum") * F.col("buc")
    minimum = (listed.filter(F.col("old_price") > 0).join(sizes, "pack_id").join(regions, "cohort_id")
               .join(set_minimums(product_settings, costs, as_of=as_of), PLACE)
               .filter((F.col("old_price") < 0.9975 * floor) & (quarter_round(floor) > F.col("old_price")))
               .select("cohort_id", "pack_id", F.lit("minimum").alias("rule"), "old_price", quarter_round(floor).alias("new_price")))
    bands = competitor_price_bands(scraped_listings, costs, as_of=as_of)
    below = current_prices(price_lists, packs).join(regions, "cohort_id").join(bands, PLACE).filter(
        F.col("unit_price") < 0.995 * F.col("p_min"))
    classes = abc_classes(order_lines, shop_orders, as_of=as_of).select("product_id", "warehouse_id", "class").join(
        F.broadcast(warehouses.select("warehouse_id", "cohort_id")), "warehouse_id")
    aim = F.when(F.col("class") == "A", F.col("p25")).when(F.col("class") == "B", F.col("p50")).otherwise(F.col("p75"))
    aims = below.join(classes, ["cohort_id", "product_id"]).groupBy("cohort_id", "product_id").agg(F.min(aim).alias("aim"))
    on_sale = sizes.filter(F.col("deleted_at").isNull() | (F.col("deleted_at") > ts(as_of)))
    market = aims.join(on_sale, "product_id").join(listed, ["cohort_id", "pack_id"], "left").select(
        "cohort_id", "pack_id", F.lit("below_market").alias("rule"), "old_price",
        quarter_round(F.col("aim") * F.col("buc")).alias("new_price"))
    return minimum.unionByName(market)


def run_marketplace_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marketplace_prices(t.market_listings, t.packs, t.costs)


def run_regional_market_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return regional_market_prices(t.scraped_listings, t.costs, t.market_listings, t.packs)


def run_share_group_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return share_group_prices(run_regional_market_prices(spark, root), t.product_settings, t.costs)


def run_source_price_bands(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return source_price_bands(run_regional_market_prices(spark, root), t.product_settings, t.order_lines, t.shop_orders, t.warehouses)


def run_align_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return align_prices(t.price_lists, t.packs, t.warehouses, t.product_settings, t.costs, t.scraped_listings,
                        t.order_lines, t.shop_orders)
