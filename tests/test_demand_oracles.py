"""Demand jobs against their plain-SQL statements on the small and odd tables."""

import pytest

from compare import assert_same, duck_frame
from shelfmark.operators import demand as d

SKU = ["product_id", "warehouse_id"]
CASES = {
    "abc_classes": (d.run_abc_classes, d.ABC_CLASSES_SQL, SKU),
    "top_pack": (d.run_top_pack, d.TOP_PACK_SQL, SKU),
    "ticket_stats": (d.run_ticket_stats, d.TICKET_STATS_SQL, ["warehouse_id"]),
    "value_to_weight": (d.run_value_to_weight, d.VALUE_TO_WEIGHT_SQL, SKU),
    "normal_refill": (d.run_normal_refill, d.NORMAL_REFILL_SQL, SKU),
    "order_size_percentiles": (d.run_order_size_percentiles, d.ORDER_SIZE_PERCENTILES_SQL, ["cohort_id", "product_id"]),
    "intraday_share": (d.run_intraday_share, d.INTRADAY_SHARE_SQL, ["warehouse_id", "cat"]),
    "retailer_home_warehouse": (d.run_retailer_home_warehouse, d.RETAILER_HOME_WAREHOUSE_SQL, ["retailer_id", "warehouse_id"]),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, which, name):
    run, sql, key = CASES[name]
    root = f"{data_dir}/{which}"
    assert_same(run(spark, root), duck_frame(root, sql), key=key)
