"""The sales fact: which lines count, and how it is built."""

import datetime as dt
from types import SimpleNamespace

import pytest

from shelfmark.operators import sales
from shelfmark.sources import SCHEMAS

AS_OF = dt.datetime(2026, 6, 30, 15)


def noon(day):
    return dt.datetime(2026, 6, day, 12)


def table(spark, name, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows], SCHEMAS[name])


def order(i, status=6, loaded=1, **more):
    return dict(order_id=i, retailer_id=7, status_id=status, channel="retailer", created_at=noon(1), loaded_at=noon(loaded)) | more


def line(i, **more):
    return dict(order_id=i, product_id=1, pack_id=1, warehouse_id=1, item_count=2, buc=6, total_price=9.0, created_at=noon(1), loaded_at=noon(1)) | more


@pytest.fixture(scope="module")
def extracts(spark):
    # Made-up orders: 1 is repeated, 2 was cancelled later, 3 was delivered in the end.
    orders = table(spark, "shop_orders", order(1), order(1), order(2), order(2, 7, 2), order(3, 1), order(3, 6, 2, retailer_id=8))
    lines = table(spark, "order_lines", line(1), line(1), line(1, cohort_id=5), line(1, loaded_at=noon(2)), line(2), line(3), line(3, item_count=0), line(9))
    return lines, orders


def test_repeats_count_once_and_the_newest_state_decides(extracts):
    fact = sales.valid_lines(*extracts, as_of=AS_OF).collect()
    assert sorted((r.order_id, r.retailer_id, r.cohort_id or 0, r.units) for r in fact) == [(1, 7, 0, 12), (1, 7, 0, 12), (1, 7, 5, 12), (3, 8, 0, 12)]
    state = {r.order_id: (r.status_id, r.versions) for r in sales.order_state(extracts[1]).collect()}
    assert state == {1: (6, 2), 2: (7, 2), 3: (6, 2)}


def test_the_fact_keeps_no_table_of_lines_in_memory(extracts):
    plan = sales.valid_lines(*extracts, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 2


def test_a_stored_fact_gives_the_same_lines(spark, extracts):
    stored = sales.stored_fact(SimpleNamespace(spark=spark, order_lines=extracts[0], shop_orders=extracts[1]))
    for period in ({"lookback_days": 60}, {"lookback_days": 1}):
        want, got = (sales.valid_lines(x, extracts[1], as_of=AS_OF, **period) for x in (extracts[0], stored))
        assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
