"""Market jobs: plain-SQL comparisons, ladder properties and hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_frame
from shelfmark.operators import market as mk

CASES = {
    "scraped_unit_prices": (mk.run_scraped_unit_prices, mk.SCRAPED_UNIT_PRICES_SQL,
                            ["product_id", "region", "source", "supplier"]),
    "competitor_price_bands": (mk.run_competitor_price_bands, mk.COMPETITOR_PRICE_BANDS_SQL, ["product_id", "region"]),
    "brand_margin_bands": (mk.run_brand_margin_bands, mk.BRAND_MARGIN_BANDS_SQL, ["region", "brand", "cat"]),
    "brand_fallback_prices": (mk.run_brand_fallback_prices, mk.BRAND_FALLBACK_PRICES_SQL, ["product_id", "region"]),
    "price_position": (mk.run_price_position, mk.PRICE_POSITION_SQL, ["cohort_id", "product_id"]),
    "market_position_mix": (mk.run_market_position_mix, mk.MARKET_POSITION_MIX_SQL, ["region", "position"]),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, which, name):
    run, sql, key = CASES[name]
    root = f"{data_dir}/{which}"
    assert_same(run(spark, root), duck_frame(root, sql), key=key)


def test_position_ladder_of_a_band(spark):
    df = spark.createDataFrame(
        [(u, 10.0, 12.0, 14.0, 16.0, 18.0) for u in (9.0, 10.0, 12.0, 14.0, 16.0, 18.0, 19.0)]
        + [(5.0, None, None, None, None, None)],
        "u double, p_min double, p25 double, p50 double, p75 double, p_max double",
    )
    got = [r.p for r in df.select(mk.position_of(F.col("u")).alias("p")).collect()]
    assert got == ["Below Min", "At Min", "At 25th", "At 50th", "At 75th", "At Max", "Above Market", "No Market Data"]


def test_subdivide_splits_wide_gaps_only(spark):
    df = spark.createDataFrame([([-0.02, 0.1, 0.12],), ([0.05],), ([],)], "m array<double>")
    got = [r.s for r in df.select(mk.subdivide_margins(F.col("m"), F.lit(0.03)).alias("s")).collect()]
    # The first gap runs from 0 (floored) to 0.1: ceil(0.1 / 0.03) = 4 equal parts.
    assert [round(x, 6) for x in got[0]] == [-0.02, 0.0, 0.025, 0.05, 0.075, 0.1, 0.12]
    assert got[1] == [0.05] and got[2] == []


def test_ladders_are_sorted_distinct_positive_quarters(spark, sf001):
    rows = mk.run_market_ladder_build(spark, sf001).collect()
    assert rows
    for r in rows:
        t = r.price_tiers
        assert t == sorted(set(t)) and all(p > 0 and abs(p * 4 - round(p * 4)) < 1e-9 for p in t)
    keys = [(r.product_id, r.region) for r in rows]
    assert len(keys) == len(set(keys))


def test_ladder_percentiles_interpolate_like_percentile(spark):
    lad = spark.createDataFrame([(1, "R", 8.0, [9.0, 10.0, 12.0, 16.0])],
                                "product_id long, region string, wac double, price_tiers array<double>")
    r = mk.ladder_percentiles_from(lad).collect()[0]
    assert (r.price_min, r.price_p25, r.price_p50, r.price_p75, r.price_max) == (9.0, 9.75, 11.0, 13.0, 16.0)
    assert r.margin_min == pytest.approx(1 - 8 / 9) and r.margin_max == pytest.approx(0.5)


def test_effective_ladder_prefers_market_then_tiers(spark):
    market = spark.createDataFrame([(1, "R", [10.0, 11.0])], "product_id long, region string, price_tiers array<double>")
    tiers = spark.createDataFrame([(1, 7, [0.1, 0.2]), (2, 7, [0.0, 0.5, 1.2]), (3, 7, [0.1])],
                                  "product_id long, warehouse_id long, margin_tiers array<double>")
    costs = spark.createDataFrame([(1, 9.0), (2, 9.0), (3, 0.0)], "product_id long, wac_p double").select(
        "product_id", F.lit("2026-01-01").cast("timestamp_ntz").alias("from_at"),
        F.lit(None).cast("timestamp_ntz").alias("to_at"), F.lit(1.0).alias("wac1"),
        F.lit(None).cast("double").alias("wac4"), "wac_p")
    wh = spark.createDataFrame([(7, "R")], "warehouse_id long, region string")
    got = {r.product_id: r for r in mk.effective_ladders_from(market, tiers, costs, wh).collect()}
    assert got[1].ladder_source == "market" and got[1].price_tiers == [10.0, 11.0]
    assert got[2].ladder_source == "margin_tiers" and got[2].price_tiers == [18.0]
    assert got[3].ladder_source == "none" and got[3].price_tiers == []


def test_mad_keep_drops_tenfold_price(spark):
    df = spark.createDataFrame([(1, x) for x in (10.0, 10.2, 9.9, 10.1, 101.0)], "k long, x double")
    kept = sorted(r.x for r in mk.mad_keep(df, ["k"], "x").collect())
    assert kept == [9.9, 10.0, 10.1, 10.2]


def test_market_jobs_keep_their_grain(spark, sf001):
    for run, key in [(mk.run_market_signals, ["product_id", "region"]),
                     (mk.run_robust_market_band, ["product_id", "region"]),
                     (mk.run_consensus_band, ["product_id", "region"]),
                     (mk.run_revenue_by_position, ["product_id", "position"]),
                     (mk.run_effective_ladders, ["product_id", "warehouse_id"])]:
        df = run(spark, sf001)
        n = df.count()
        assert n > 0
        assert df.select(*key).distinct().count() == n
