"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "warehouses", "products", "packs", "costs", "retailers", "shop_orders", "order_lines",
    "stock_close", "price_lists", "price_actions", "scraped_listings", "targets",
    "purchase_orders", "product_settings", "discounts", "market_listings",
)


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return "T:" + pd.Timestamp(v).isoformat()
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows(df: pd.DataFrame, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")]


def assert_same(spark_df, expected: pd.DataFrame, key=None, cols=None):
    """Assert equal multisets of rows (floats to 1e-6), matched on ``key`` when given."""
    got = spark_df.toPandas()
    cols = cols or list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    g, e = rows(got, cols), rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs oracle {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in g}
        assert len(gk) == len(g), "spark result repeats a key"
        for r in e:
            k = tuple(r[i] for i in idx)
            assert k in gk, f"key {k} missing from spark result"
            assert _close(gk[k], r), f"row for {k} differs:\n spark  {gk[k]}\n oracle {r}"
    else:
        def sk(r):
            return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in r)

        for a, b in zip(sorted(g, key=sk), sorted(e, key=sk)):
            assert _close(a, b), f"rows differ:\n spark  {a}\n oracle {b}"
