"""Margin jobs: plain-SQL comparisons and hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_frame
from shelfmark.operators import margin as m

CASES = {
    "margin_volatility": (m.run_margin_volatility, m.MARGIN_VOLATILITY_SQL, ["product_id", "warehouse_id"]),
    "margin_outlier_filter": (m.run_margin_outlier_filter, m.MARGIN_OUTLIER_FILTER_SQL, ["product_id", "warehouse_id", "day"]),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, which, name):
    run, sql, key = CASES[name]
    root = f"{data_dir}/{which}"
    assert_same(run(spark, root), duck_frame(root, sql), key=key)


def test_weighted_quantile_takes_first_value_reaching_the_share(spark):
    df = spark.createDataFrame([(1, 10.0, 1.0), (1, 20.0, 1.0), (1, 30.0, 2.0)], "k long, x double, w double")
    r = m.weighted_quantiles(df, ["k"], "x", "w", {"p50": 0.5, "p10": 0.1, "p90": 0.9}).collect()[0]
    assert (r.p50, r.p10, r.p90, r.n) == (20.0, 10.0, 30.0, 3)


def test_tiers_from_bounds_worked_case(spark):
    df = spark.createDataFrame([(0.04, 0.02, 0.10)], "lo double, opt double, hi double")
    tiers = df.select(m.tiers_from_bounds(F.col("lo"), F.col("opt"), F.col("hi")).alias("t")).collect()[0].t
    assert [round(x, 6) for x in tiers] == [0.02, 0.03, 0.04, 0.06, 0.08, 0.10, 0.12, 0.14]


def test_tier_fallback_skips_negative_and_missing_levels(spark):
    b = spark.createDataFrame(
        [("warehouse", 1, 10, "R", -0.05, -0.01), ("region", 1, None, "R", None, 0.2), ("global", 1, None, None, 0.04, 0.10),
         ("warehouse", 2, 10, "R", 0.01, 0.09)],
        "level string, product_id long, warehouse_id long, region string, lower double, upper double",
    )
    o = spark.createDataFrame([(1, 10, 0.02), (2, 10, None)], "product_id long, warehouse_id long, optimal_margin double")
    w = spark.createDataFrame([(10, "R")], "warehouse_id long, region string")
    got = {r.product_id: r for r in m.margin_tiers_from(b, o, w).collect()}
    assert got[1].tier_source == "global"
    assert [round(x, 6) for x in got[1].margin_tiers][:3] == [0.02, 0.03, 0.04]
    assert got[2].tier_source == "warehouse" and round(got[2].margin_tiers[0], 6) == 0.01


def test_margin_jobs_run_and_keep_their_grain(spark, sf001):
    for run, key in [(m.run_peak_margin, ["product_id", "warehouse_id"]),
                     (m.run_optimal_margin, ["product_id", "warehouse_id"]),
                     (m.run_margin_tiers, ["product_id", "warehouse_id"]),
                     (m.run_margin_boundaries, ["level", "product_id", "warehouse_id", "region"])]:
        df = run(spark, sf001)
        n = df.count()
        assert n > 0
        assert df.select(*key).distinct().count() == n
    tiers = m.run_margin_tiers(spark, sf001).select("margin_tiers").collect()
    assert all(t.margin_tiers == sorted(t.margin_tiers) for t in tiers)


def test_margin_tiers_cost_the_daily_sales_once(spark, monkeypatch):
    calls = []
    daily = spark.sql("select 1L product_id, 1L warehouse_id, date'2026-06-01' day, 10.0D nmv, 8.0D cogs, 0.2D margin")
    monkeypatch.setattr(m, "_daily_window", lambda *a, **b: calls.append(b) or daily)
    m.margin_tiers(None, None, None, spark.sql("select 1L warehouse_id, 'A' region"))
    assert len(calls) == 1
