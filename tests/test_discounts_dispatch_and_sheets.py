"""Discount results, delivery routes, the tracked sheet and today's effectiveness:
against their plain SQL, and on hand-made rows where SQL says little."""

import datetime as dt

import pytest
from shelfmark.functions import overlap_join, running_total
from shelfmark.operators import  market_sources, today, tracked_sheet
from shelfmark.sources import Tables

SKU = ["product_id", "warehouse_id"]
TIER = ["discount_id", "product_id", "warehouse_id", "pack_id", "tier"]


def test_gaps_are_filled_by_the_weighted_median_of_the_group(spark, data_dir):
    from pyspark.sql import functions as F

    made = "product_id long, region string, low double, high double"
    bands = spark.createDataFrame([(1, "A", 1.0, None), (2, "A", 2.0, 9.0), (3, "A", 3.0, None), (9, "A", 7.0, None), (1, "B", 4.0, 5.0)], made)
    members = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5), (4, 6), (9, 6), (3, 4)], "product_id long, group_id long")
    weights = spark.createDataFrame([(1, "A", 1.0), (2, "A", 1.0), (3, "A", 3.0), (2, "B", 8.0)], "product_id long, region string, weight double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in market_sources.fill_from_group(bands, members, weights, ["low", "high"]).collect()}
    assert got == {(1, "A"): (1.0, 9.0, 1), (2, "A"): (2.0, 9.0, 0), (3, "A"): (3.0, 9.0, 1), (4, "A"): (3.0, 9.0, 2), (9, "A"): (7.0, None, 0),
                   (1, "B"): (4.0, 5.0, 0), (2, "B"): (4.0, 5.0, 2), (3, "B"): (4.0, 5.0, 2), (4, "B"): (4.0, 5.0, 2)}
    found = market_sources.run_source_price_bands(spark, f"{data_dir}/odd")
    assert found.filter("filled > 0").count() and found.filter(F.coalesce(*market_sources.BANDS).isNull()).count() == 0
    assert found.count() == found.select("product_id", "region").distinct().count()


def test_spans_that_overlap_meet_once(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    spans = [(i % 2, i, day(a), day(a + n)) for i, (a, n) in enumerate([(0, 30), (0, 30), (5, 0), (6, 0), (7, 1), (8, 1), (30, 3), (29, 1), (14, 7), (20, 0)])]
    left = spark.createDataFrame(spans, "k int, i int, a timestamp_ntz, z timestamp_ntz")
    right = spark.createDataFrame([s for s in spans if s[3] > s[2]], "k int, j int, b timestamp_ntz, y timestamp_ntz")
    found = overlap_join(left, right, ["k"], ("a", "z"), ("b", "y"))
    want = sorted((i, j) for k, i, a, z in spans for m, j, b, y in spans if k == m and y > b and a < y and (b < z or b == a))
    assert sorted((r.i, r.j) for r in found.collect()) == want
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_running_totals_do_not_depend_on_the_buckets(spark):
    values = [5.0, 5.0, 3.0, 0.0, 0.0, -1.0, 9.0, 0.5, -2.0] * 3
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    want, total = {}, 0.0
    for i, v in sorted(enumerate(values), key=lambda r: (-r[1], r[0])):
        total += v
        want[i] = total
    for buckets in (2, 5, 50):
        assert {r.id: r.running for r in running_total(rows, "v", "id", buckets=buckets).collect()} == pytest.approx(want)


def test_a_renewed_sheet_keeps_its_dates(spark, data_dir, tmp_path):
    t, path = Tables(spark, f"{data_dir}/sf0.001"), str(tmp_path / "sheet")
    first = {r.pack_id: r.first_seen for r in tracked_sheet.refresh_sheet(t, path).collect()}
    assert dt.date(2026, 6, 30) in first.values() and len(set(first.values())) > 1
    later = tracked_sheet.refresh_sheet(t, path, as_of=dt.datetime(2026, 7, 1, 9)).collect()
    assert later and all(first.get(r.pack_id, dt.date(2026, 7, 1)) == r.first_seen for r in later)
