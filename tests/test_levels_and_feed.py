"""The discount level of each situation, and one-to-one matching of the feed."""

import datetime as dt

import numpy as np
import pytest

from shelfmark.operators import feed
from test_supply_and_market_sources import AS_OF, cost, day, table

LADDER = [8.0, 9.5, 9.7, 9.8, 9.9, 10.0, 11.0]
ROW = dict(price=10.0, wac=9.0, tm=0.1, doh=10.0, zero_demand=None, pace="on_track", old_pct=None, price_tiers=LADDER)
CASES = [
    # changes to the row, reason, target price, percent
    (dict(price=None), "no_price", None, 0.0),
    (dict(doh=2.0), "low_stock", None, 0.0),
    (dict(doh=2.0, zero_demand=True), "stuck_stock", 9.5, 5.01),
    (dict(doh=31.0), "stuck_stock", 9.5, 5.01),
    (dict(doh=31.0, wac=12.0), "at_floor", None, 0.0),
    (dict(doh=31.0, price_tiers=[11.0, 11.4]), "stuck_stock", 9.6, 4.01),
    (dict(doh=31.0, price_tiers=[11.0]), "stuck_stock", 9.8, 2.01),
    (dict(doh=31.0, price_tiers=[]), "stuck_stock", 9 / 0.91, 1.1),
    (dict(doh=31.0, price_tiers=None, wac=9.99), "stuck_stock", 9.99 / (1 - 0.0009), 0.25),
    (dict(doh=31.0, wac=1.0), "stuck_stock", 8.0, 6.0),
    (dict(), "one_down", 9.9, 1.01),
    (dict(old_pct=3.0), "keep", 9.7, 3.01),
    (dict(pace="dropping"), "two_down", 9.8, 2.01),
    (dict(pace=None, price_tiers=[9.9, 10.0]), "two_down", 9.9, 1.01),
    (dict(pace="dropping", old_pct=2.5), "deeper", 9.7, 3.01),
    (dict(pace="dropping", old_pct=5.5), "deeper", 9.5, 5.01),
    (dict(pace="growing"), "smallest_step", 9.9, 1.01),
    (dict(pace="growing", old_pct=2.5), "shallower", 9.8, 2.01),
    (dict(pace="growing", old_pct=0.5), "shallower", 9.95, 0.51),
    (dict(price_tiers=[9.99]), "one_down", 9.99, 0.0),
    (dict(price_tiers=[11.0]), "one_down", None, 0.0),
]


def test_one_to_one_equals_a_greedy_choice(spark):
    rng = np.random.default_rng(4)
    pairs = sorted({(int(a), int(b)): float(s) for a, b, s in zip(rng.integers(0, 40, 400), rng.integers(0, 30, 400), rng.integers(0, 25, 400))}.items())
    pairs += [((40 + i, 30 + i), 50.0 - i) for i in range(8)] + [((41 + i, 30 + i), 49.5 - i) for i in range(7)]   # each choice depends on the last
    rows = spark.createDataFrame([(a, b, s, "x") for (a, b), s in pairs] + [(1, 99, None, "x")], "l long, r long, s double, other string")
    want, used = set(), set()
    for (a, b), s in sorted(pairs, key=lambda p: (-p[1], p[0])):
        if ("l", a) not in used and ("r", b) not in used:
            want.add((a, b, s))
            used |= {("l", a), ("r", b)}
    assert {tuple(r)[:3] for r in feed.one_to_one(rows, "l", "r", "s").collect()} == want
    assert feed.one_to_one(rows.limit(0), "l", "r", "s").count() == 0


def test_feed_meets_products_of_its_category_size_and_price(spark):
    product = lambda i, name, size, cat="Tea": dict(product_id=i, name=name, brand="Rozo", cat=cat, size=size, unit="g")
    products = table(spark, "products", product(1, "Rozo Tea 40g", "40"), product(2, "Rozo Tea 250g", "250"), product(3, "Rozo Coffee 40g", "40", "Coffee"),
                     dict(product_id=4, name="Lima Tea 40g", brand="Lima", cat="Tea"), dict(product_id=5, name="Lima Coffee 40g", brand="Lima", cat="Coffee"))
    packs = table(spark, "packs", *(dict(product_id=i, pack_id=i, buc=1) for i in range(1, 6)))
    prices = table(spark, "price_lists", *(dict(cohort_id=1, product_id=i, pack_id=i, price=10.0) for i in range(1, 6)))
    offer = lambda i, name, price, units=1, cats=("Tea",), **more: dict(
        listing_id=i, source="feed", name=name, price=price, units=units, cats=list(cats) if cats else None, seen_at=day(29)) | more
    listings = table(
        spark, "market_listings", offer(1, "ROZO TEA 40 g", 126.0, 12), offer(2, "Rozo Tea 250 g", 60.0), offer(3, "Rozo coffee 40g", 10.0, cats=None),
        offer(4, "Lima tea 40g", 30.0), offer(5, "ROZO TEA 40 g", 999.0, seen_at=day(25)), offer(6, "Lima Coffee 40g", None), offer(7, "Rozo tea 40g x", 10.0))
    costs = table(spark, "costs", *(cost(i, 9.0) for i in range(1, 6)))
    matches = feed.match_one_to_one(listings, products, packs, prices, costs, as_of=AS_OF)
    got = {r.name: (r.product_id, r.reading, round(r.unit_price, 3)) for r in matches.collect()}
    assert got.pop("Rozo Tea 250 g") == (2, "multiple", 10.0) and got.pop("Rozo coffee 40g")[0] == 3
    assert len(got) == 1 and set(got) <= {"ROZO TEA 40 g", "Rozo tea 40g x"}     # a tripled price and a taken product are left out
    paid = {r.product_id: (round(r.unit_price, 3), r.seen_on, r.rescaled) for r in feed.feed_prices(matches, listings, costs, prices, packs, as_of=AS_OF).collect()}
    assert paid[2] == (10.0, dt.date(2026, 6, 29), True) and paid[3] == (10.0, dt.date(2026, 6, 29), False)
