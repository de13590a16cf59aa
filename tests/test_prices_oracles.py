"""Price-list and target jobs against their plain-SQL statements."""

import pytest

from compare import assert_same, duck_frame
from shelfmark.operators import prices as p

CASES = {
    "current_prices": (p.run_current_prices, p.CURRENT_PRICES_SQL, ["cohort_id", "product_id"]),
    "current_cart_rules": (p.run_current_cart_rules, p.CURRENT_CART_RULES_SQL, ["cohort_id", "product_id"]),
    "sellable_packs": (p.run_sellable_packs, p.SELLABLE_PACKS_SQL, ["pack_id"]),
    "target_margins": (p.run_target_margins, p.TARGET_MARGINS_SQL, ["region", "brand", "cat"]),
    "launch_prices": (p.run_launch_prices, p.LAUNCH_PRICES_SQL, ["cohort_id", "pack_id"]),
    "under_target_repricing": (p.run_under_target_repricing, p.UNDER_TARGET_REPRICING_SQL, ["product_id", "warehouse_id"]),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, which, name):
    run, sql, key = CASES[name]
    root = f"{data_dir}/{which}"
    assert_same(run(spark, root), duck_frame(root, sql), key=key)
