"""Declared schemas of the raw extracts.

Reading with a fixed schema means a missing or retyped column fails the read
instead of silently turning into defaults downstream.  Times are
``timestamp_ntz`` in business-local time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _B, _I = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "warehouses": _schema(
        ("warehouse_id", _L), ("name", _S), ("cohort_id", _L), ("region", _S), ("parent_id", _L)
    ),
    "products": _schema(
        ("product_id", _L), ("name", _S), ("size", _S), ("unit", _S), ("brand", _S),
        ("cat", _S), ("section_id", _L), ("is_active", _B), ("created_at", _TS),
    ),
    "packs": _schema(
        ("product_id", _L), ("pack_id", _L), ("name", _S), ("buc", _L), ("weight_g", _D),
        ("is_basic_unit", _B), ("deleted_at", _TS),
    ),
    "costs": _schema(
        ("product_id", _L), ("from_at", _TS), ("to_at", _TS), ("wac1", _D), ("wac4", _D), ("wac_p", _D)
    ),
    "retailers": _schema(
        ("retailer_id", _L), ("district_id", _L), ("city", _S), ("region", _S), ("segment", _S),
        ("is_active", _B), ("created_at", _TS),
    ),
    "shop_orders": _schema(
        ("order_id", _L), ("parent_order_id", _L), ("retailer_id", _L), ("warehouse_id", _L),
        ("district_id", _L), ("created_at", _TS), ("delivered_at", _TS), ("status_id", _I),
        ("channel", _S), ("order_price", _D), ("discount", _D), ("loaded_at", _TS),
    ),
    "order_lines": _schema(
        ("order_id", _L), ("product_id", _L), ("pack_id", _L), ("warehouse_id", _L), ("cohort_id", _L),
        ("item_count", _L), ("buc", _L), ("total_price", _D), ("sku_discount", _D),
        ("qty_discount", _D), ("created_at", _TS), ("loaded_at", _TS),
    ),
    "stock_close": _schema(
        ("product_id", _L), ("warehouse_id", _L), ("available", _L), ("observed_at", _TS)
    ),
    "price_lists": _schema(
        ("cohort_id", _L), ("product_id", _L), ("pack_id", _L), ("price", _D), ("cart_rule", _L),
        ("is_customized", _B), ("is_visible", _B), ("updated_at", _TS),
    ),
    "price_actions": _schema(
        ("source", _S), ("created_at", _TS), ("product_id", _L), ("warehouse_id", _L),
        ("cohort_id", _L), ("current_price", _D), ("new_price", _D), ("current_cart_rule", _L),
        ("new_cart_rule", _L), ("status", _S), ("action", _S), ("reason", _S),
        ("activate_sku_discount", _B), ("activate_qd", _B),
    ),
    "scraped_listings": _schema(
        ("source", _S), ("supplier", _S), ("name", _S), ("brand", _S), ("region", _S),
        ("unit_type", _S), ("quantity", _D), ("price", _D), ("created_at", _TS),
        ("mapped_product_id", _L),
    ),
    "targets": _schema(
        ("day", _DATE), ("region", _S), ("brand", _S), ("cat", _S), ("margin", _D), ("nmv", _D)
    ),
    "purchase_orders": _schema(
        ("product_id", _L), ("warehouse_id", _L), ("created_at", _TS), ("confirmation_status", _S),
        ("ordered_qty", _L), ("reason", _S),
        ("lead_times", T.ArrayType(_schema(("supplier_id", _L), ("lead_hours", _D), ("updated_at", _TS)))),
    ),
    "product_settings": _schema(
        ("product_id", _L), ("group_ids", T.ArrayType(_L)),
        ("minimum_prices", T.ArrayType(_schema(
            ("region", _S), ("min_price", _D), ("created_at", _TS), ("deleted_at", _TS)))),
        ("dispatch", T.ArrayType(_schema(("district_id", _L), ("warehouse_id", _L)))), ("first_seen", _DATE),
    ),
    "discounts": _schema(
        ("discount_id", _L), ("product_id", _L), ("percent", _D), ("start_at", _TS), ("end_at", _TS),
        ("is_active", _B), ("retailer_ids", T.ArrayType(_L)), ("warehouse_id", _L), ("pack_id", _L), ("quantity", _L),
    ),
    "market_listings": _schema(
        ("listing_id", _L), ("source", _S), ("price", _D), ("seller_id", _L), ("is_active", _B), ("region", _S),
        ("product_id", _L), ("available", _L), ("max_per_order", _L), ("min_ticket", _D), ("name", _S),
        ("category", _S), ("cats", T.ArrayType(_S)), ("package_unit", _S), ("units", _L), ("in_stock", _B),
        ("seen_at", _TS),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)
