"""Hand-made cases for rules that tables of realistic rows seldom exercise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import market
from shelfmark.plans import runs


def test_equal_prices_do_not_drop_the_others(spark):
    df = spark.createDataFrame([(1, 10.0)] * 5 + [(1, 11.0), (2, 3.0), (2, 9.0)], "k long, v double")
    assert market.mad_keep(df, ["k"], "v").count() == 8


def test_a_clear_outlier_still_goes(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (9, 10, 10.5, 11, 12, 90)], "k long, v double")
    assert 90.0 not in [r.v for r in market.mad_keep(df, ["k"], "v").collect()]


def test_ladder_quantile_lies_between_entries(spark):
    row = spark.range(1).select(runs._ladder_quantile(F.array(*map(F.lit, (10.0, 11.0, 12.0, 13.0))), 0.5).alias("q")).first()
    assert row.q == 11.5
