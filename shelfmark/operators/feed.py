"""A competitor's product feed: matched to the catalog one to one, and priced.

The feed has categories of its own; each row lists the catalog categories they
cover. A feed row meets only products of its brand, of these categories and of
its size, so the pairs per row stay few however large the catalog grows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import as_date, ts
from ..session import reliable_checkpoint
from ..sources import Tables
from .costs import cost_as_of
from .matching import (
    brand_candidates_from, brand_lexicon, catalog_items, catalog_pack_prices, category_words, normalise, pair_features,
    with_attributes, with_category_words,
)

PRICE_GAP = 0.2           # prices of the same product differ by less
MOST_PIECES = 50          # largest pack multiple that is looked for
SIZE_STEP = 1.15          # sizes further apart than this are other products


def feed_items(market_listings: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 8) -> DataFrame:
    """One row per name in the feed: its newest offer with a price."""
    since = _dt.datetime.combine(as_date(as_of) - _dt.timedelta(days=days), _dt.time())
    rows = market_listings.filter(
        (F.col("source") == "feed") & (F.col("price") > 0) & F.col("name").isNotNull()
        & (F.col("seen_at") >= ts(since)) & (F.col("seen_at") < ts(as_of)))
    newest = rows.groupBy("name").agg(F.max_by(
        F.struct("listing_id", "category", "cats", F.greatest(F.coalesce("units", F.lit(1)), F.lit(1)).alias("units"), "price", "seen_at"),
        F.struct("seen_at", "listing_id")).alias("f"))
    return newest.select("name", "f.*")


def size_bin(value: Column) -> Column:
    return F.floor(F.log(F.when(value > 0, value)) / F.log(F.lit(SIZE_STEP)))


def feed_pairs(feed: DataFrame, items: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Feed rows with the products of their brand, category and size.

    A row without categories may match any; a size is compared only where both
    sides name one."""
    brands = brand_candidates_from(feed, lexicon).select("listing_id", "brand_key", F.col("terms").alias("brand_terms"))
    sized = F.col("size_value").isNotNull()
    # Keys: category (or any), then size bin with its neighbours (or none).
    at = F.when(sized, F.array(*(size_bin(F.col("size_value")) + i for i in (-1, 0, 1)), F.lit(None).cast("bigint"))).otherwise(F.array(F.lit(-1).cast("bigint")))
    left = feed.join(brands, "listing_id").select(
        "listing_id", "brand_key", "brand_terms", *(F.col(c).alias(f"l_{c}") for c in ("cwords", "cats", "size_value", "size_unit", "variants")),
        F.explode(F.when(F.size("covers") > 0, F.col("covers")).otherwise(F.array(F.lit("")))).alias("in_cat"), at.alias("bins")).withColumn("bin", F.explode("bins"))
    ways = F.array(F.struct(F.col("cat").alias("in_cat"), size_bin(F.col("size_value")).alias("bin")), F.struct(F.lit("").alias("in_cat"), size_bin(F.col("size_value")).alias("bin")),
                   F.struct(F.col("cat").alias("in_cat"), F.lit(-1).cast("bigint").alias("bin")), F.struct(F.lit("").alias("in_cat"), F.lit(-1).cast("bigint").alias("bin")))
    right = items.filter("brand_key is not null").select(
        F.col("brand_key").alias("of_brand"), "product_id", *(F.col(c).alias(f"p_{c}") for c in ("cwords", "size_value", "size_unit", "variants", "cat_key")),
        F.explode(ways).alias("w")).select("*", F.col("w.in_cat").alias("of_cat"), F.col("w.bin").alias("of_bin")).drop("w")
    met = left.join(right, (F.col("brand_key") == F.col("of_brand")) & (F.col("in_cat") == F.col("of_cat")) & F.col("bin").eqNullSafe(F.col("of_bin")))
    return met.drop("in_cat", "of_cat", "bins", "bin", "of_bin", "of_brand").dropDuplicates(["listing_id", "product_id", "brand_key"])


def price_reading(price: Column, units: Column, unit_price: Column, buc: Column) -> Column:
    """How a package price fits a pack of ours: (gap, reading, pieces), the closest of
    the price per piece, the price of the whole pack, and the price per piece of
    something that holds an even number of our units."""
    each = price / units
    apart = lambda a, b: F.abs(a - b) / F.greatest(a, b)
    times = F.round(each / unit_price).cast("bigint")
    fits = (times > 1) & (times <= MOST_PIECES) & (times % 2 == 0) & (F.abs(each / unit_price - times) < 0.1 * times)
    read = lambda gap, name, pieces: F.struct(gap.alias("gap"), F.lit(name).alias("reading"), pieces.cast("bigint").alias("pieces"))
    return F.array_min(F.filter(F.array(
        read(apart(each, unit_price), "per_unit", units), read(apart(price, unit_price * buc), "pack", buc),
        F.when(fits, read(apart(each / times, unit_price), "multiple", units * times))), lambda r: r.isNotNull()))


def one_to_one(pairs: DataFrame, left: str, right: str, score: str) -> DataFrame:
    """The rows of ``pairs`` that a greedy choice by falling ``score`` keeps when
    every ``left`` and every ``right`` may be used once (ties: smaller ids).

    In each round all pairs that are the best choice of both sides are taken at
    once, and what they use up is left out of the next. The best pair of all is
    such a pair, so the rounds end; they are as many as choices depend on each other.
    """
    order = F.struct(F.col(score).alias("s"), (-F.col(left)).alias("l"), (-F.col(right)).alias("r"))
    rest = reliable_checkpoint(pairs.filter(F.col(score).isNotNull()).withColumn("_order", order).dropDuplicates([left, right]))
    taken = None
    while not rest.isEmpty():
        best = lambda side: rest.groupBy(side).agg(F.max("_order").alias(f"_best_{side}"))
        now = reliable_checkpoint(rest.join(best(left), left).join(best(right), right).filter(
            (F.col("_order") == F.col(f"_best_{left}")) & (F.col("_order") == F.col(f"_best_{right}"))).select(*rest.columns))
        taken = now if taken is None else taken.unionByName(now)
        rest = reliable_checkpoint(rest.join(now.select(left), left, "left_anti").join(now.select(right), right, "left_anti"))
    return (rest if taken is None else taken).select(*pairs.columns)


def match_one_to_one(market_listings: DataFrame, products: DataFrame, packs: DataFrame, price_lists: DataFrame, costs: DataFrame, *,
                     as_of: _dt.datetime = DEFAULT_AS_OF, min_text: float = 40.0, min_score: float = 100.0) -> DataFrame:
    """Feed names matched to catalog products, no name and no product twice.

    A pair must agree on brand, category, size and variant and in price, per piece,
    per pack or by an even pack multiple. Score: text similarity, 10 for an equal
    size and up to 30 for a close price.
    """
    items = catalog_items(products)
    words = reliable_checkpoint(category_words(items))
    lexicon = reliable_checkpoint(brand_lexicon(items, words))
    items = with_category_words(items, "product_id", words)
    feed = feed_items(market_listings, as_of=as_of).withColumnRenamed("cats", "covers").withColumn("norm", normalise(F.col("name")))
    feed = reliable_checkpoint(with_category_words(with_attributes(feed), "listing_id", words))
    found = pair_features(feed_pairs(feed, items, lexicon)).filter(~F.col("size_conflict") & ~F.col("variant_conflict"))
    found = found.filter((F.col("text_score") >= min_text) & ((F.col("text_score") >= 90) | F.col("word_overlap"))).groupBy("listing_id", "product_id").agg(
        F.max("text_score").alias("text_score"), F.max("size_match").alias("size_match"))
    ours = catalog_pack_prices(packs, price_lists, costs, as_of=as_of)
    offer = feed.select("listing_id", "name", "price", "units")
    priced = found.join(offer, "listing_id").join(ours, "product_id").withColumn(
        "fit", price_reading(F.col("price"), F.col("units"), F.col("unit_price"), F.col("buc"))).filter(F.col("fit.gap") <= PRICE_GAP)
    best = priced.groupBy("listing_id", "name", "product_id", "text_score", "size_match", "price").agg(
        F.min(F.struct("fit", "pack_id")).alias("b")).select("*", "b.pack_id", "b.fit.*")
    score = F.col("text_score") + F.when(F.col("size_match"), 10).otherwise(0) + 30 * (1 - F.col("gap"))
    pairs = best.withColumn("score", score).filter(F.col("score") >= min_score).select(
        "listing_id", "name", "product_id", "pack_id", "text_score", F.col("gap").alias("price_gap"), "reading",
        (F.col("price") / F.col("pieces")).alias("unit_price"), "score")
    return one_to_one(pairs, "listing_id", "product_id", "score")


def feed_prices(matches: DataFrame, market_listings: DataFrame, costs: DataFrame, price_lists: DataFrame, packs: DataFrame, *,
                as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    """Current unit price in the feed of each matched product (name, product_id).

    The newest day in stock counts. A price near the cost of its package is taken
    per piece; any other is read as an even multiple of our unit and must then fit
    the cost more closely. Prices that fit neither way are left out.
    """
    since = _dt.datetime.combine(as_date(as_of) - _dt.timedelta(days=days), _dt.time())
    rows = market_listings.filter((F.col("source") == "feed") & (F.col("price") > 0) & F.coalesce("in_stock", F.lit(True))
                                  & (F.col("seen_at") >= ts(since)) & (F.col("seen_at") < ts(as_of)))
    wac = cost_as_of(costs, as_of=as_of).filter("wac_p > 0").select("product_id", "wac_p")
    ours = catalog_pack_prices(packs, price_lists, costs, as_of=as_of).groupBy("product_id").agg(F.min("unit_price").alias("ours"))
    each = F.col("price") / F.greatest(F.coalesce("units", F.lit(1)), F.lit(1))
    seen = rows.select("name", "price", "units", "seen_at").join(matches.select("name", "product_id"), "name").join(wac, "product_id").join(ours, "product_id").withColumn("each", each)
    near = F.abs(F.col("each") - F.col("wac_p")) < 0.3 * F.col("wac_p")
    # An even number of our units in one piece of theirs, or the other way round.
    even = lambda x: F.greatest(F.round(x / 2) * 2, F.lit(2.0))
    scaled = F.when(F.col("each") > F.col("ours"), F.col("each") / even(F.col("each") / F.col("ours"))).otherwise(
        F.col("each") * even(F.col("ours") / F.col("each")))
    unit = F.when(near & F.col("each").between(0.8 * F.col("wac_p"), 1.3 * F.col("wac_p")), F.struct(F.lit(1).alias("track"), F.col("each").alias("unit_price"))).when(
        ~near & scaled.between(0.9 * F.col("wac_p"), 1.2 * F.col("wac_p")), F.struct(F.lit(2).alias("track"), scaled.alias("unit_price")))
    good = seen.withColumn("u", unit).filter("u is not null").select("product_id", F.to_date("seen_at").alias("day"), "u.*")
    # Newest day first, then the surer way of reading.
    by = good.groupBy("product_id", "day", "track").agg(F.avg("unit_price").alias("unit_price"))
    return by.groupBy("product_id").agg(F.max_by(F.struct("unit_price", "day", "track"), F.struct("day", (-F.col("track")).alias("t"))).alias("b")).select(
        "product_id", "b.unit_price", F.col("b.day").alias("seen_on"), (F.col("b.track") == 2).alias("rescaled"))


def run_match_one_to_one(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_one_to_one(t.market_listings, t.products, t.packs, t.price_lists, t.costs)


def run_feed_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feed_prices(run_match_one_to_one(spark, root), t.market_listings, t.costs, t.price_lists, t.packs)
