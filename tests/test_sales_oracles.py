"""Sales-fact jobs against their plain-SQL statements on the small and odd tables."""

import pytest

from compare import assert_same, duck_frame
from shelfmark.operators import sales

CASES = {
    "latest_orders": (sales.run_latest_orders, sales.LATEST_ORDERS_SQL, ["order_id"]),
    "clean_sales_fact": (sales.run_clean_sales_fact, sales.CLEAN_SALES_FACT_SQL, None),
    "cost_at_sale": (sales.run_cost_at_sale, sales.COST_AT_SALE_SQL, None),
    "daily_sku_sales": (sales.run_daily_sku_sales, sales.DAILY_SKU_SALES_SQL, ["day", "product_id", "warehouse_id"]),
    "uth_sales": (sales.run_uth_sales, sales.UTH_SALES_SQL, ["product_id", "warehouse_id"]),
    "last_hour_sales": (sales.run_last_hour_sales, sales.LAST_HOUR_SALES_SQL, ["product_id", "warehouse_id"]),
    "realised_discount": (sales.run_realised_discount, sales.REALISED_DISCOUNT_SQL, ["product_id", "warehouse_id"]),
    "order_economics": (sales.run_order_economics, sales.ORDER_ECONOMICS_SQL, None),
    "rejected_sales_lines": (sales.run_rejected_sales_lines, sales.REJECTED_SALES_LINES_SQL, None),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, which, name):
    run, sql, key = CASES[name]
    root = f"{data_dir}/{which}"
    got = run(spark, root)
    assert_same(got, duck_frame(root, sql), key=key)
