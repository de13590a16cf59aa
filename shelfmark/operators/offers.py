"""Basket-offer audiences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import overlap_join
from .sales import order_state


def buying_spans(orders: DataFrame, *, days: int) -> DataFrame:
    """(district_id, retailer_id, from_at, until): the moments that have an order of
    the retailer in the district in the ``days`` days before them, as few half-open
    spans as possible."""
    key, reach = ["district_id", "retailer_id"], F.expr(f"INTERVAL {int(days)} DAYS")
    by_time = Window.partitionBy(*key).orderBy("created_at")
    at = orders.select(*key, "created_at").dropna(subset=["district_id", "created_at"]).distinct()
    begins = F.coalesce(F.col("created_at") > F.lag("created_at").over(by_time) + reach, F.lit(True))
    spans = at.withColumn("_begins", begins.cast("int")).withColumn("_span", F.sum("_begins").over(by_time))
    after = F.expr("INTERVAL '0.000001' SECOND")      # an order counts for later moments only
    return spans.groupBy(*key, "_span").agg(
        (F.min("created_at") + after).alias("from_at"), (F.max("created_at") + reach + after).alias("until")).drop("_span")


def offer_audience(offers: DataFrame, shop_orders: DataFrame, *, days: int = 30) -> DataFrame:
    """Retailers listed on an offer plus those who ordered in one of its
    listed districts in the ``days`` days before it starts.

    ``offers``: ``(offer_id, start_at, retailer_ids array<bigint>,
    district_ids array<bigint>)``; one row per (offer, retailer) with the
    routes that reached it.  For the district route a retailer's orders in a
    district become the spans of time in which an offer reaches them
    (:func:`buying_spans`), so an offer meets a retailer once and not once per order.
    """
    listed = offers.select("offer_id", F.explode("retailer_ids").alias("retailer_id"), F.lit("listed").alias("route"))
    od = offers.select("offer_id", "start_at", F.explode("district_ids").alias("district_id"))
    st = order_state(shop_orders, columns=["retailer_id", "district_id", "created_at"])
    by_district = overlap_join(od, buying_spans(st, days=days), ["district_id"], ("start_at", "start_at"), ("from_at", "until")).select(
        "offer_id", "retailer_id", F.lit("district").alias("route"))
    return listed.unionByName(by_district).groupBy("offer_id", "retailer_id").agg(
        F.array_sort(F.collect_set("route")).alias("routes"))


RULE_KINDS = ("all_of", "one_of")
RULE_LEVELS = ("brand", "cat", "product")


def offer_rule_tables(offers: DataFrame) -> DataFrame:
    """Flatten basket offers' rules.

    ``offers``: ``(offer_id, start_at, end_at, rules array<struct<kind,
    level, value, min_qty, min_value>>)``.  One row per offer and rule with
    its minimums, plus per-offer flags saying which kinds of rule
    (all-of or one-of, by brand, category or product) the offer uses, so
    the offers can be filtered by rule type without reading the rules.
    """
    r = offers.select("offer_id", "start_at", "end_at", F.posexplode("rules").alias("rule_index", "r")).select(
        "offer_id", "start_at", "end_at", "rule_index", "r.kind", "r.level", "r.value", "r.min_qty", "r.min_value")
    def has(kind: str, level: str) -> F.Column:
        return F.exists("rules", lambda x: (x["kind"] == kind) & (x["level"] == level)).alias(f"has_{kind}_{level}")

    flags = offers.select("offer_id", *[has(k, lv) for k in RULE_KINDS for lv in RULE_LEVELS])
    return r.join(flags, "offer_id")
