"""Purchase orders, parent warehouses, shared competitor prices and inherited
price lists on small hand-made rows."""

import datetime as dt

import pytest

from shelfmark.operators import market_sources, supply
from shelfmark.sources import SCHEMAS

AS_OF = dt.datetime(2026, 6, 30, 15)


def table(spark, name, *rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows], SCHEMAS[name])


def day(d, hour=12):
    return dt.datetime(2026, 6, d, hour)


def cost(product, wac=10.0):
    return dict(product_id=product, from_at=day(1), wac1=wac, wac4=wac, wac_p=wac)


def test_latest_purchase_order_and_its_arrival(spark):
    a = dict(product_id=1, warehouse_id=1, created_at=day(29), confirmation_status=" NO ", ordered_qty=5,
             lead_times=[(1, 10.0, day(1)), (2, 24.0, day(2)), (3, 99.0, None)])
    older = dict(product_id=1, warehouse_id=1, created_at=day(20), confirmation_status="pending")
    confirmed = dict(product_id=2, warehouse_id=1, created_at=day(16), confirmation_status="Yes", lead_times=[])
    too_old = dict(product_id=3, warehouse_id=1, created_at=day(14))
    got = {r.product_id: r for r in supply.purchase_order_status(
        table(spark, "purchase_orders", a, a, older, confirmed, too_old), as_of=AS_OF).collect()}
    assert set(got) == {1, 2}
    assert tuple(got[1])[2:] == (day(29), "no", 5, 2, 24.0, day(29) + dt.timedelta(hours=72))
    assert tuple(got[2])[2:] == (day(16), "yes", 0, 0, 72.0, None)


def test_children_count_towards_their_parent(spark):
    w = table(spark, "warehouses", dict(warehouse_id=1), dict(warehouse_id=2, parent_id=1))
    order = lambda i, wh: dict(order_id=i, retailer_id=7, warehouse_id=wh, created_at=day(20), status_id=6,
                               channel="retailer", loaded_at=day(20))
    line = lambda i, wh: dict(order_id=i, product_id=1, pack_id=1, warehouse_id=wh, item_count=2, buc=3, total_price=9.0,
                              created_at=day(20), loaded_at=day(20))
    stock = [dict(product_id=1, warehouse_id=1, available=0, observed_at=day(29)),
             dict(product_id=1, warehouse_id=2, available=4, observed_at=day(29)),
             dict(product_id=2, warehouse_id=9, available=None, observed_at=day(29))]
    rows = supply.parent_warehouse_totals(
        w, table(spark, "order_lines", line(1, 1), line(2, 2)), table(spark, "shop_orders", order(1, 1), order(2, 2)),
        table(spark, "stock_close", *stock), as_of=AS_OF).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 12, 18.0, 1, 0, 4), (2, 9, 0, 0.0, 0, None, None)]


def test_regions_borrow_from_the_nearest_one_with_prices(spark):
    seen = lambda region, price: dict(source="s", supplier="x", region=region, quantity=1.0, price=price, created_at=day(29), mapped_product_id=1)
    got = market_sources.regional_market_prices(
        table(spark, "scraped_listings", seen("Cairo", 11.0), seen("Coast", 12.0)), table(spark, "costs", cost(1)),
        table(spark, "market_listings"), table(spark, "packs"), as_of=AS_OF).collect()
    assert {(r.region, r.unit_price, r.borrowed_from) for r in got} == {
        ("Cairo", 11.0, None), ("Coast", 12.0, None), ("Giza", 11.0, "Cairo"), ("Delta", 12.0, "Coast"), ("Upper", 11.0, "Cairo")}


def test_marketplace_listings_fit_packs_by_cost(spark):
    offer = dict(listing_id=1, source="marketplace", price=66.0, is_active=True, region="Cairo", product_id=1, available=1,
                 max_per_order=5, min_ticket=100.0)
    listings = [offer | dict(listing_id=i) for i in range(6)] + [offer | dict(listing_id=6, min_ticket=9000.0), offer | dict(listing_id=7, max_per_order=None)]
    packs = [dict(product_id=1, pack_id=i, buc=b) for i, b in enumerate((1, 6, 6, 24))]
    got = market_sources.marketplace_prices(table(spark, "market_listings", *listings), table(spark, "packs", *packs),
                                            table(spark, "costs", cost(1)), as_of=AS_OF).collect()
    assert {(r.listing_id, r.buc, r.unit_price) for r in got} == {(i, 6, 11.0) for i in range(6)}


def test_group_members_share_prices_that_fit_their_cost(spark):
    prices = spark.createDataFrame([(1, "Cairo", 11.0), (1, "Cairo", 15.0), (9, "Cairo", 50.0)], "product_id long, region string, unit_price double")
    groups = table(spark, "product_settings", dict(product_id=1, group_ids=[4, 4]), dict(product_id=2, group_ids=[4, 5]),
                   dict(product_id=3, group_ids=[5]), dict(product_id=9))
    got = market_sources.share_group_prices(prices, groups, table(spark, "costs", cost(1), cost(2, 8.0), cost(3)), as_of=AS_OF).collect()
    assert sorted(map(tuple, got)) == [(1, "Cairo", 11.0, False), (1, "Cairo", 15.0, False), (2, "Cairo", 11.0, True), (9, "Cairo", 50.0, False)]


@pytest.mark.parametrize("as_of, found", [(AS_OF, {12.0}), (dt.datetime(2026, 7, 3), {12.0}), (dt.datetime(2026, 7, 8), set())])
def test_minimums_last_for_their_month(spark, as_of, found):
    entries = [("Cairo", 11.0, day(2), None), ("Cairo", 12.0, day(3), None), ("Cairo", 13.0, day(4), day(5)), ("Giza", 90.0, day(3), None)]
    got = market_sources.set_minimums(table(spark, "product_settings", dict(product_id=1, minimum_prices=entries)),
                                      table(spark, "costs", cost(1)), as_of=as_of).collect()
    assert {r.minimum for r in got} == found
