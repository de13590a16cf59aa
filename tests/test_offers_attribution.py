"""Offer rule tables and discount attribution on hand-built rows."""

import datetime as dt

import pytest
from shelfmark.operators import offers as of

RULES = "array<struct<kind:string,level:string,value:string,min_qty:bigint,min_value:double>>"


def test_offer_rules_flatten_with_flags(spark):
    offers = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 3), [("all_of", "cat", "Tea", 2, 10.0), ("one_of", "brand", "Rozo", 1, None)]),
         (2, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 3), [])],
        f"offer_id long, start_at timestamp_ntz, end_at timestamp_ntz, rules {RULES}")
    rows = of.offer_rule_tables(offers).collect()
    assert [(r.offer_id, r.rule_index, r.kind, r.level, r.value, r.min_qty) for r in sorted(rows, key=lambda r: r.rule_index)] == [
        (1, 0, "all_of", "cat", "Tea", 2), (1, 1, "one_of", "brand", "Rozo", 1)]
    r = rows[0]
    assert r.has_all_of_cat and r.has_one_of_brand and not r.has_one_of_product and not r.has_all_of_brand
