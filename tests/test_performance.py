"""Benchmarks, status and achievement: hand-built panels and grain checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import performance as pf

AS_OF = dt.datetime(2026, 6, 30, 15, 0)


def _panel(spark, rows):
    return spark.createDataFrame(
        rows, "product_id long, warehouse_id long, day date, units long, nmv double, opening long, "
              "closing long, in_stock boolean, retailers long")


def test_status_bands(spark):
    vals = [None, 0.0, 0.39, 0.4, 0.69, 0.89, 0.9, 1.15, 1.16, 1.74, 1.75]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    got = [r.s for r in df.select(pf.status_label(F.col("r")).alias("s")).collect()]
    assert got == ["No Data", "No Data", "Critical", "Struggling", "Struggling", "Underperforming", "On Track",
                   "On Track", "Over Achiever", "Over Achiever", "Star Performer"]


def test_blend_renormalises_over_available_ratios(spark):
    df = spark.createDataFrame([(1.0, None, 2.0, 0.2, 0.4, 0.4)], "a double, b double, c double, x double, y double, z double")
    r = df.select(pf._blend(*[F.col(c) for c in "abcxyz"]).alias("v")).collect()[0].v
    assert r == pytest.approx((0.2 * 1.0 + 0.4 * 2.0) / 0.6)


def test_daily_weekly_and_fallback_benchmarks(spark):
    base = dt.date(2026, 5, 1)
    rows = []
    # SKU (1, 7): ten in-stock days selling 1..10 units, then a gap.
    for i in range(10):
        d = base + dt.timedelta(days=i)
        rows.append((1, 7, d, i + 1, 1.0, 5, 5, True, 1))
    # SKU (2, 7): only out-of-stock days; falls back to the brand-category median.
    rows.append((2, 7, base, 0, 0.0, 0, 0, False, 0))
    products = spark.createDataFrame([(1, "B", "C"), (2, "B", "C")], "product_id long, brand string, cat string")
    b = {r.product_id: r for r in pf.demand_benchmarks_from(_panel(spark, rows), products, as_of=AS_OF).collect()}
    # p80 of 1..10 with linear interpolation: 1 + 0.8 * 9 = 8.2.
    assert b[1].bench_units == pytest.approx(8.2) and b[1].bench_source == "history"
    # 7-day sums with >= 4 in-stock days: windows ending on days 4..10 of the run.
    sums = sorted(sum(range(max(1, k - 6), k + 1)) for k in range(4, 11))
    pos = 0.8 * (len(sums) - 1)
    lo = int(pos)
    assert b[1].bench_units_7d == pytest.approx(sums[lo] + (sums[lo + 1] - sums[lo]) * (pos - lo))
    assert b[2].bench_units == pytest.approx(8.2) and b[2].bench_source == "brand_cat"
    # No three earlier months: month to date falls back to daily x elapsed days (29).
    assert b[1].bench_units_mtd == pytest.approx(8.2 * 29)


def test_status_raises_benchmark_for_fast_sellers(spark):
    bench = spark.createDataFrame(
        [(1, 7, 10.0, 2.0, 70.0, 290.0, 14.0, 58.0, 4.0)],
        "product_id long, warehouse_id long, bench_units double, bench_retailers double, bench_units_7d double, "
        "bench_units_mtd double, bench_retailers_7d double, bench_retailers_mtd double, sd_units double")
    actual = spark.createDataFrame(
        [(1, 7, 20.0, 4.0, 140.0, 28.0, 580.0, 116.0, 1, 7, 29)],
        "product_id long, warehouse_id long, units_yday double, retailers_yday double, units_7d double, "
        "retailers_7d double, units_mtd double, retailers_mtd double, stock_yday long, stock_7d long, stock_mtd long")
    r = pf.performance_status_from(bench, actual, as_of=AS_OF).collect()[0]
    # First blend is 2.0 > 1.1, so the daily benchmark rises by 0.5 * sd = 2 to 12.
    assert r.target_units == pytest.approx(12.0)
    assert r.units_ratio_yday == pytest.approx(round(20 / 12, 2))
    assert r.status in ("Over Achiever", "Star Performer") and r.is_high


def test_performance_jobs_keep_their_grain(spark, sf001):
    for run in (pf.run_demand_benchmarks, pf.run_performance_status, pf.run_yesterday_achievement,
                pf.run_in_stock_share, pf.run_turnover_target, pf.run_stock_health, pf.run_uth_achievement):
        df = run(spark, sf001)
        n = df.count()
        assert n > 0, run.__name__
        assert df.select("product_id", "warehouse_id").distinct().count() == n, run.__name__


def test_in_stock_share_is_a_share(spark, sf001):
    rows = pf.run_in_stock_share(spark, sf001).collect()
    assert all(r.in_stock_share is None or -1e-9 <= r.in_stock_share <= 1 + 1e-9 for r in rows)
    assert all(r.in_stock_hours <= AS_OF.hour for r in rows)
