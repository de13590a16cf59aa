"""Shared pieces of the plain-SQL statements of the jobs.

Several jobs carry a plain SQL statement of what they compute, written
against the raw tables as views under their own names (DuckDB dialect).  The
statements build their common table expressions from these pieces.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2026-06-30 15:00:00'"
TODAY_SQL = "DATE '2026-06-30'"


def order_state_cte(name: str = "state") -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, status_id DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)"""


def valid_lines_cte(
    name: str = "valid",
    lookback_days: int | None = 240,
    as_of: str | None = AS_OF_SQL,
    extra_where: str = "",
    extra_cols: str = "",
) -> str:
    """CTEs ``state`` and ``<name>``: the validated sales fact."""
    conds = [
        "s.status_id NOT IN (7, 12)",
        "lower(trim(s.channel)) IN ('retailer', 'telesales')",
        "l.item_count <> 0",
        "l.total_price IS NOT NULL",
    ]
    if as_of is not None:
        conds.append(f"l.created_at < {as_of}")
        if lookback_days is not None:
            conds.append(f"CAST(l.created_at AS DATE) >= CAST({as_of} AS DATE) - {lookback_days}")
    if extra_where:
        conds.append(extra_where)
    extra = f", {extra_cols}" if extra_cols else ""
    return f"""{order_state_cte()},
{name} AS (
  SELECT l.order_id, s.retailer_id, l.product_id, l.pack_id, l.warehouse_id, l.cohort_id,
         CAST(l.created_at AS DATE) AS day, l.created_at, l.item_count, l.buc,
         l.item_count * l.buc AS units, l.total_price AS nmv, l.sku_discount, l.qty_discount{extra}
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN state s USING (order_id)
  WHERE {' AND '.join(conds)}
)"""


def costs_cte(name: str = "ncosts") -> str:
    """CTE ``<name>``: cost rows, each valid until the product's next revision."""
    return f"""{name} AS (
  SELECT product_id, from_at,
         least(to_at, lead(from_at) OVER (PARTITION BY product_id ORDER BY from_at)) AS to_at,
         wac1, wac4, wac_p
  FROM (SELECT DISTINCT ON (product_id, from_at) * FROM costs)
)"""


def costed_cte(name: str = "costed", source: str = "valid", t_col: str = "created_at") -> str:
    """CTEs ``ncosts`` and ``<name>``: ``source`` plus the half-open ``wac_p`` and COGS."""
    return f"""{costs_cte()},
{name} AS (
  SELECT v.*, coalesce(c.wac_p, 0) AS unit_cost, v.units * coalesce(c.wac_p, 0) AS cogs
  FROM {source} v LEFT JOIN ncosts c
    ON c.product_id = v.product_id AND c.from_at <= v.{t_col} AND (c.to_at IS NULL OR v.{t_col} < c.to_at)
)"""


def daily_close_cte(name: str = "closes") -> str:
    """CTE ``<name>``: per SKU row and day the ``available`` of that day's latest row."""
    return f"""{name} AS (
  SELECT product_id, warehouse_id, day, close FROM (
    SELECT product_id, warehouse_id, CAST(observed_at AS DATE) AS day, available AS close,
           row_number() OVER (PARTITION BY product_id, warehouse_id, CAST(observed_at AS DATE)
                              ORDER BY observed_at DESC, available DESC) AS rn
    FROM stock_close) WHERE rn = 1
)"""
