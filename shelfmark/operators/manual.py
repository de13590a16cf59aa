"""Hand-made inputs: override sheets, manual price requests and the deal calendar.

Sheets are read as text with an explicit header clean-up and every value is
coerced with ``try_cast``, so a typo drops a row (returned with its reason)
instead of failing the run or silently turning into a default.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import DEFAULT_AS_OF
from ..functions import as_date, day_lit, quarter_round, ts

OVERRIDE_COLUMNS = {"product_id": "bigint", "fixed_price": "double", "fixed_cart": "bigint", "hidden": "boolean"}
# Header spellings accepted for each override column, after lower-casing and
# turning runs of spaces, dashes and dots into one underscore.
HEADER_ALIASES = {
    "product_id": ("product_id", "product", "sku", "id"),
    "fixed_price": ("fixed_price", "price", "fixed"),
    "fixed_cart": ("fixed_cart", "cart", "cart_rule", "max_qty"),
    "hidden": ("hidden", "hide", "invisible"),
}


def clean_header(name: str) -> str:
    out = "".join(ch if ch.isalnum() else "_" for ch in name.strip().lower())
    while "__" in out:
        out = out.replace("__", "_")
    return out.strip("_")


def read_overrides(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read hand-edited override sheets (CSV files under ``path``).

    Headers are cleaned and mapped to ``product_id, fixed_price, fixed_cart,
    hidden``; numbers are coerced with ``try_cast`` (Arabic digits and
    thousands separators removed first); rows without a product or with a
    value that does not parse are rejected with their reason.  When a product
    appears more than once, the last row of the sheet wins.  Returns
    ``(overrides, rejected)``.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    rename = {}
    for c in raw.columns:
        k = clean_header(c)
        for target, aliases in HEADER_ALIASES.items():
            if k in aliases and target not in rename.values():
                rename[c] = target
    df = raw.select(*[F.col(f"`{c}`").alias(t) for c, t in rename.items()],
                    F.monotonically_increasing_id().alias("_row"), F.input_file_name().alias("_file"))
    for c in OVERRIDE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))

    def num(c: str) -> Column:
        s = F.translate(F.trim(F.col(c)), "٠١٢٣٤٥٦٧٨٩٫,", "0123456789.")
        return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(None)).otherwise(s)

    t = df.select(
        "_row", "_file", F.col("product_id").alias("_pid_text"),
        num("product_id").try_cast("bigint").alias("product_id"),
        num("fixed_price").try_cast("double").alias("fixed_price"),
        num("fixed_cart").try_cast("double").alias("_cart"),
        F.lower(F.trim(F.col("hidden"))).alias("_hide"),
        F.col("fixed_price").alias("_price_text"), F.col("fixed_cart").alias("_cart_text"),
    )
    hide = (F.when(F.col("_hide").isin("1", "true", "yes", "y", "x", "نعم"), True)
            .when(F.col("_hide").isNull() | F.col("_hide").isin("", "0", "false", "no", "n", "لا"), False))
    t = t.withColumn("hidden", hide).withColumn("fixed_cart", F.col("_cart").cast("bigint"))
    reason = (F.when(F.col("product_id").isNull(), "product_id")
              .when(F.col("_price_text").isNotNull() & (F.trim("_price_text") != "") & F.col("fixed_price").isNull(),
                    "fixed_price")
              .when((F.col("fixed_price") <= 0), "fixed_price")
              .when(F.col("_cart_text").isNotNull() & (F.trim("_cart_text") != "")
                    & (F.col("_cart").isNull() | (F.col("_cart") <= 0) | (F.col("_cart") != F.floor("_cart"))),
                    "fixed_cart")
              .when(F.col("hidden").isNull(), "hidden"))
    t = t.withColumn("reason", reason)
    good = t.filter(F.col("reason").isNull())
    last = good.groupBy("product_id").agg(F.max_by(F.struct("fixed_price", "fixed_cart", "hidden"),
                                                   F.struct("_file", "_row")).alias("_o"))
    overrides = last.select("product_id", "_o.fixed_price", "_o.fixed_cart", "_o.hidden")
    rejected = t.filter(F.col("reason").isNotNull()).select(F.col("_pid_text").alias("product_id"), "_price_text",
                                                             "_cart_text", "reason")
    return overrides, rejected


REQUEST_TYPES = ("market_point", "range_mid", "target_margin", "step_up", "step_down", "fixed")
MARKET_POINTS = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}


def _ladder_point(arr: Column, p: Column) -> Column:
    n = F.size(arr)
    pos = (n - 1) * p
    lo, hi = F.floor(pos).cast("int"), F.ceil(pos).cast("int")
    a, b = F.try_element_at(arr, lo + 1), F.try_element_at(arr, hi + 1)
    return a + (b - a) * (pos - lo)


def apply_price_requests(requests: DataFrame, ladders: DataFrame, costs_now: DataFrame, *,
                         step_up_gap: float = 0.25, step_down_gap: float = 0.5) -> DataFrame:
    """Turn manual price requests into prices or error statuses.

    ``requests``: ``(request_id, product_id, warehouse_id, current_price,
    request_type, value)``; ``ladders``: ``(product_id, warehouse_id,
    price_tiers)``; ``costs_now``: ``(product_id, wac_p)``.  Types:
    ``market_point`` (value 0..1 or min/p25/p50/p75/max along the ladder),
    ``range_mid`` (middle of the ladder), ``target_margin`` (price at that
    margin over cost), ``step_up`` / ``step_down`` (next ladder price more
    than 0.25 above / 0.5 below), ``fixed`` (the value).  Prices are rounded
    to the 0.25 grid; a request that cannot be served gets a status instead.
    """
    r = requests.join(ladders.select("product_id", "warehouse_id", "price_tiers"), ["product_id", "warehouse_id"],
                      "left").join(costs_now.select("product_id", "wac_p"), "product_id", "left")
    lad = F.coalesce(F.col("price_tiers"), F.array().cast("array<double>"))
    v = F.col("value")
    point = F.coalesce(F.element_at(F.create_map(*[x for k, q in MARKET_POINTS.items() for x in (F.lit(k), F.lit(q))]),
                                    F.lower(F.trim(v))), F.trim(v).try_cast("double"))
    num = F.trim(v).try_cast("double")
    cur = F.col("current_price")
    t = F.col("request_type")
    price = (F.when(t == "market_point", _ladder_point(lad, point))
             .when(t == "range_mid", (F.array_min(lad) + F.array_max(lad)) / 2)
             .when(t == "target_margin", F.when((num < 1) & (F.col("wac_p") > 0), F.col("wac_p") / (1 - num)))
             .when(t == "step_up", F.array_min(F.filter(lad, lambda p: p > cur + step_up_gap)))
             .when(t == "step_down", F.array_max(F.filter(lad, lambda p: p < cur - step_down_gap)))
             .when(t == "fixed", num))
    status = (F.when(~t.isin(*REQUEST_TYPES) | t.isNull(), "unknown_type")
              .when(t.isin("market_point", "range_mid", "step_up", "step_down") & (F.size(lad) == 0), "no_ladder")
              .when((t == "market_point") & (point.isNull() | (point < 0) | (point > 1)), "bad_value")
              .when((t == "target_margin") & (F.col("wac_p").isNull() | (F.col("wac_p") <= 0)), "no_cost")
              .when(t.isin("target_margin", "fixed") & num.isNull(), "bad_value")
              .when(t.isin("step_up", "step_down") & cur.isNull(), "no_current_price")
              .when(price.isNull(), "no_step")
              .when(price <= 0, "bad_value")
              .otherwise("ok"))
    return r.select("request_id", "product_id", "warehouse_id", "request_type", "value", "current_price",
                    F.when(status == "ok", quarter_round(price)).alias("new_price"), status.alias("status"))


def daily_deal_rotation(calendar: DataFrame, *, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's deal products shown at their deal price; every other product
    of the calendar hidden at its latest deal price.

    ``calendar``: ``(day, cohort_id, product_id, deal_price)``."""
    today = day_lit(as_of)
    past = calendar.filter(F.col("day") <= today)
    today_rows = past.filter(F.col("day") == today).groupBy("cohort_id", "product_id").agg(
        F.max("deal_price").alias("price")).withColumn("visible", F.lit(True))
    latest = past.groupBy("cohort_id", "product_id").agg(
        F.max_by("deal_price", F.struct("day", "deal_price")).alias("price"), F.max("day").alias("last_day"))
    hidden = latest.join(today_rows.select("cohort_id", "product_id"), ["cohort_id", "product_id"], "left_anti") \
        .select("cohort_id", "product_id", "price", F.lit(False).alias("visible"))
    return today_rows.unionByName(hidden)
