"""Stock jobs against their plain-SQL statements on the small and odd tables."""

import pytest

from compare import assert_same, duck_frame
from shelfmark.operators import stock

SKU = ["product_id", "warehouse_id"]
CASES = {
    "sales_stock_panel": (stock.run_sales_stock_panel, stock.SALES_STOCK_PANEL_SQL, SKU + ["day"]),
    "period_totals": (stock.run_period_totals, stock.PERIOD_TOTALS_SQL, SKU),
    "out_of_stock_yesterday": (stock.run_out_of_stock_yesterday, stock.OUT_OF_STOCK_YESTERDAY_SQL, SKU),
    "zero_demand_skus": (stock.run_zero_demand_skus, stock.ZERO_DEMAND_SKUS_SQL, SKU),
    "min_selling_qty": (stock.run_min_selling_qty, stock.MIN_SELLING_QTY_SQL, SKU),
    "warehouse_turnover": (stock.run_warehouse_turnover, stock.WAREHOUSE_TURNOVER_SQL, ["warehouse_id"]),
    "brand_turnover": (stock.run_brand_turnover, stock.BRAND_TURNOVER_SQL, ["rank"]),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, which, name):
    run, sql, key = CASES[name]
    root = f"{data_dir}/{which}"
    assert_same(run(spark, root), duck_frame(root, sql), key=key)
