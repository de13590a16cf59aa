"""Retailers that a basket offer reaches through its districts."""

import datetime as dt

from shelfmark.operators import offers

START = dt.datetime(2026, 6, 30)


def test_an_offer_meets_each_buyer_of_its_district_once(spark):
    # Invented orders: (retailer, days before the offer starts).
    orders = [(1, 1), (1, 10), (1, 39), (2, 30), (3, 30.00001), (4, 0), (5, 90), (5, 10), (6, 90), (6, -1)]
    shop_orders = spark.createDataFrame(
        [(n, r, 7, START - dt.timedelta(days=d), START, 6) for n, (r, d) in enumerate(orders)],
        "order_id long, retailer_id long, district_id long, created_at timestamp_ntz, loaded_at timestamp_ntz, status_id long")
    offer = spark.createDataFrame([(1, START, [9], [7])], "offer_id long, start_at timestamp_ntz, retailer_ids array<long>, district_ids array<long>")
    got = {r.retailer_id: list(r.routes) for r in offers.offer_audience(offer, shop_orders).collect()}
    assert got == {9: ["listed"], 1: ["district"], 2: ["district"], 5: ["district"]}
    assert offers.buying_spans(shop_orders.filter("retailer_id = 1"), days=30).count() == 1
    assert offers.buying_spans(shop_orders.filter("retailer_id = 5"), days=30).count() == 2
