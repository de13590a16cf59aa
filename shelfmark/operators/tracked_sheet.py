"""The sheet of products the commercial team tracks, renewed as a whole every day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, FEATURE_LOOKBACK_DAYS
from ..functions import as_date, day_lit, div, running_total, ts
from ..functions.sqltext import valid_lines_cte
from ..session import reliable_checkpoint
from ..sources import Tables
from ..sources.versions import add_version, latest_version
from .demand import unique_packs
from .sales import valid_lines

MAIN_COHORT = 1201
# Classes by the running share of revenue, a product's own included.
CLASS_ABOVE = (("D", 0.9), ("C", 0.8), ("B", 0.4))


def keep_first_seen(rows: DataFrame, stored: DataFrame, key: str, *, today: _dt.date) -> DataFrame:
    """``rows`` with ``first_seen``: the date ``stored`` (key, first_seen) has for
    the key, or ``today``. The earliest counts where it has several."""
    seen = stored.groupBy(F.col(key).alias("_key")).agg(F.min("first_seen").alias("_seen"))
    return rows.join(seen, F.col(key) == F.col("_key"), "left").select(
        *rows.columns, F.coalesce("_seen", day_lit(today)).alias("first_seen"))


def revenue_classes(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame, *,
                    as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """(product_id, class) of all products sold since the month that held the day
    ``FEATURE_LOOKBACK_DAYS`` ago, by their share of the last ``days`` days' revenue."""
    today = as_date(as_of)
    first = (today - _dt.timedelta(days=FEATURE_LOOKBACK_DAYS)).replace(day=1)
    recent = F.col("day") > day_lit(today - _dt.timedelta(days=days))
    sold = valid_lines(order_lines, shop_orders, as_of=as_of, lookback_days=(today - first).days).groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("nmv"))), F.lit(0.0)).alias("nmv"))
    sold = reliable_checkpoint(sold.join(products.select("product_id").distinct(), "product_id", "left_semi"))
    share = div(F.col("running"), F.lit(sold.agg(F.sum("nmv")).first()[0]))
    label = F
    for name, above in CLASS_ABOVE:
        label = label.when(share > above, name)
    return running_total(sold, "nmv", "product_id").select("product_id", label.otherwise("A").alias("class"))


def tracked_sku_sheet(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame, packs: DataFrame,
                      price_lists: DataFrame, scraped_listings: DataFrame, seen: DataFrame, *,
                      as_of: _dt.datetime = DEFAULT_AS_OF, cohort_id: int = MAIN_COHORT, market_days: int = 5) -> DataFrame:
    """One row per pack of a selling product that the cohort prices on its own: the
    price, the product's revenue class, whether a competitor price was seen lately,
    and since when the sheet holds the product.

    ``seen`` (product_id, first_seen) is the stored sheet, so a rerun changes no date.
    """
    today = as_date(as_of)
    listed = price_lists.filter((F.col("cohort_id") == cohort_id) & F.col("is_customized")).dropDuplicates(["pack_id"]).select("pack_id", "price")
    since = _dt.datetime.combine(today - _dt.timedelta(days=market_days), _dt.time())
    market = scraped_listings.filter(F.col("price").isNotNull() & (F.col("created_at") >= ts(since))).select(
        F.col("mapped_product_id").alias("product_id"), F.lit(True).alias("has_market_price")).distinct()
    rows = unique_packs(packs).select("pack_id", "product_id", "buc").join(
        revenue_classes(order_lines, shop_orders, products, as_of=as_of), "product_id").join(listed, "pack_id").join(market, "product_id", "left")
    sheet = rows.select("pack_id", "product_id", "buc", "price", "class", F.coalesce("has_market_price", F.lit(False)).alias("has_market_price"))
    return keep_first_seen(sheet, seen, "product_id", today=today)


def refresh_sheet(t: Tables, path: str, *, as_of: _dt.datetime = DEFAULT_AS_OF, cohort_id: int = MAIN_COHORT) -> DataFrame:
    """Replace the sheet stored at ``path`` and return the new one. The first sheet
    takes its dates from the products' settings."""
    spark = t.spark
    seen = latest_version(spark, path)
    seen = t.product_settings if seen is None else seen
    sheet = tracked_sku_sheet(t.order_lines, t.shop_orders, t.products, t.packs, t.price_lists, t.scraped_listings,
                              seen.select("product_id", "first_seen"), as_of=as_of, cohort_id=cohort_id)
    add_version(sheet, path, as_of)
    return latest_version(spark, path)


def run_tracked_sku_sheet(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracked_sku_sheet(t.order_lines, t.shop_orders, t.products, t.packs, t.price_lists, t.scraped_listings,
                             t.product_settings.select("product_id", "first_seen"))


TRACKED_SKU_SHEET_SQL = f"""
WITH {valid_lines_cte(lookback_days=None)},
sold AS (SELECT product_id, coalesce(sum(nmv) FILTER (WHERE day > DATE '2026-06-30' - 60), 0) AS nmv
         FROM valid SEMI JOIN products USING (product_id) WHERE day >= date_trunc('month', DATE '2026-06-30' - 120) GROUP BY ALL),
cum AS (SELECT product_id, sum(nmv) OVER (ORDER BY nmv DESC, product_id) / nullif(sum(nmv) OVER (), 0) AS cum FROM sold),
market AS (SELECT DISTINCT mapped_product_id AS product_id FROM scraped_listings
           WHERE price IS NOT NULL AND CAST(created_at AS DATE) >= DATE '2026-06-30' - 5 AND mapped_product_id IS NOT NULL)
SELECT p.pack_id, p.product_id, p.buc, l.price,
       CASE WHEN cum > 0.9 THEN 'D' WHEN cum > 0.8 THEN 'C' WHEN cum > 0.4 THEN 'B' ELSE 'A' END AS class,
       m.product_id IS NOT NULL AS has_market_price, coalesce(s.first_seen, DATE '2026-06-30') AS first_seen
FROM (SELECT DISTINCT ON (pack_id) * FROM packs) p JOIN cum USING (product_id)
JOIN (SELECT DISTINCT ON (pack_id) * FROM price_lists WHERE cohort_id = 1201 AND is_customized) l ON l.pack_id = p.pack_id
LEFT JOIN market m ON m.product_id = p.product_id LEFT JOIN product_settings s ON s.product_id = p.product_id
"""
