"""Column helpers shared by the jobs.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as _dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (business-local time), folded by Catalyst."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def day_lit(value: _dt.date | _dt.datetime) -> Column:
    """A ``date`` literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def as_date(value: _dt.date | _dt.datetime) -> _dt.date:
    return value.date() if isinstance(value, _dt.datetime) else value


def hour_start(value: _dt.datetime) -> _dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def quarter_round(c: Column) -> Column:
    """Round a price to the 0.25 grid, ties to even: ``round(4x) / 4``."""
    return F.bround(c * 4.0, 0) / 4.0


def div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (never raises under ANSI)."""
    return F.when(den != 0, num / den)


def weighted_mean(x: Column, w: Column) -> Column:
    """Aggregate ``sum(w*x) / sum(w)`` with weights clipped at 0; the plain
    mean when the weights sum to 0."""
    wc = F.greatest(F.coalesce(w, F.lit(0.0)), F.lit(0.0))
    return F.coalesce(div(F.sum(wc * x), F.sum(F.when(x.isNotNull(), wc))), F.avg(x))


def valid_at(from_col: Column, to_col: Column, t: Column) -> Column:
    """Half-open validity ``from <= t < to`` with an open-ended NULL ``to``."""
    return (from_col <= t) & (to_col.isNull() | (t < to_col))


def rows_valid_at(df: DataFrame, t: Column, from_col: str = "from_at", to_col: str = "to_at") -> DataFrame:
    """Rows of an interval table that are valid at one instant."""
    return df.filter(valid_at(F.col(from_col), F.col(to_col), t))


def latest_per_key(
    df: DataFrame, keys: Iterable[str], order: Iterable[Column], cols: Iterable[str] | None = None
) -> DataFrame:
    """One row per key: the row with the largest ``order`` struct.

    Uses ``max_by`` so the pick is an aggregate with map-side partial
    aggregation instead of a full sort of every key's rows.
    """
    keys = list(keys)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    if not cols:
        return df.select(*keys).distinct()
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def _bin(c: Column, bin_days: int) -> Column:
    return F.floor(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) / F.lit(bin_days))


def interval_lookup(
    facts: DataFrame,
    intervals: DataFrame,
    key: str,
    t_col: str,
    value_cols: Iterable[str],
    lo_day: _dt.date,
    hi_day: _dt.date,
    from_col: str = "from_at",
    to_col: str = "to_at",
    bin_days: int = 7,
) -> DataFrame:
    """Left-join each fact to the interval row of its key that contains
    ``facts[t_col]`` (half-open ``from <= t < to``, NULL ``to`` open-ended).

    The range condition is turned into an equi-join: every interval is
    expanded to the ``bin_days``-wide time bins it touches and the join runs
    on ``(key, bin)`` with the exact bounds as a residual.  A fact meets one or
    two candidate intervals instead of every interval of its key, and a hot
    key is spread over its bins instead of landing in one join partition.

    ``[lo_day, hi_day]`` is where the facts are expected; it bounds the
    expansion only.  Facts before or after it fall into one catch-all bin on
    each side, which every interval reaching that side joins, so the result
    is exact for any input.
    """
    value_cols = list(value_cols)
    lo, hi = day_lit(lo_day), day_lit(hi_day)
    lo_ts = ts(_dt.datetime.combine(lo_day, _dt.time()))
    hi_end = ts(_dt.datetime.combine(hi_day + _dt.timedelta(days=1), _dt.time()))
    lo_bin, hi_bin = _bin(lo, bin_days), _bin(hi, bin_days)
    f, t = F.col(from_col), F.col(to_col)
    overlaps = (f < hi_end) & (t.isNull() | (t > lo_ts))
    empty = F.array().cast("array<bigint>")
    main = F.when(
        overlaps,
        F.sequence(
            _bin(F.greatest(F.to_date(f), lo), bin_days),
            _bin(F.least(F.to_date(F.coalesce(t, hi_end)), hi), bin_days),
        ),
    ).otherwise(empty)
    before = F.when(f < lo_ts, F.array(lo_bin - 1)).otherwise(empty)
    after = F.when(t.isNull() | (t > hi_end), F.array(hi_bin + 1)).otherwise(empty)
    iv = intervals.select(
        F.col(key).alias("_k"),
        F.explode(F.array_distinct(F.concat(before, main, after))).alias("_b"),
        f.alias("_from"),
        t.alias("_to"),
        *[F.col(c).alias(f"_v_{c}") for c in value_cols],
    )
    tc = F.col(t_col)
    fact_bin = F.when(tc < lo_ts, lo_bin - 1).when(tc >= hi_end, hi_bin + 1).otherwise(_bin(tc, bin_days))
    cond = (
        (F.col(key) == F.col("_k"))
        & (fact_bin == F.col("_b"))
        & valid_at(F.col("_from"), F.col("_to"), tc)
    )
    joined = facts.join(iv, cond, "left")
    return joined.select(
        *[F.col(c) for c in facts.columns], *[F.col(f"_v_{c}").alias(c) for c in value_cols]
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Iterable[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_days: int = 7,
) -> DataFrame:
    """Inner join of rows with equal ``keys`` whose spans of time overlap.

    Spans are half-open; one that ends where it starts is a point in time.  As
    in :func:`interval_lookup`, spans are dealt to the time bins they touch and
    joined on ``(*keys, bin)``, so a row meets only spans of its own time.  Two
    spans that share several bins meet in the first.  Both sides are shuffled: a
    few rows may hold long lists of spans, so the size of their table says little.
    Returns the columns of ``left``, then those of ``right`` that are not keys.
    """
    keys = list(keys)

    def dealt(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        first, last = (_bin(F.col(c), bin_days) for c in span)
        return df.withColumn("_first", first).filter(first <= last).withColumn("_bin", F.explode(F.sequence(first, last)))

    (a, b), (c, d) = left_span, right_span
    rest = [x for x in right.columns if x not in keys]
    r = dealt(right, right_span).select(*keys, "_bin", F.col("_first").alias("_r_first"), *[F.col(x).alias(f"_r_{x}") for x in rest])
    met = dealt(left, left_span).join(r.hint("merge"), [*keys, "_bin"]).filter(
        (F.col("_bin") == F.greatest("_first", "_r_first"))
        & (F.col(a) < F.col(f"_r_{d}")) & ((F.col(f"_r_{c}") < F.col(b)) | (F.col(f"_r_{c}") == F.col(a))))
    return met.select(*left.columns, *[F.col(f"_r_{x}").alias(x) for x in rest])


def running_total(df: DataFrame, value: str, tie: str, name: str = "running", by: Iterable[str] = (), buckets: int = 200) -> DataFrame:
    """``df`` with the running sum of ``value`` from the largest down, the row's own
    included, for each group of ``by``; equal values follow ``tie``.

    Rows are cut into buckets of similar values, summed up inside each and moved
    by the sum of the buckets before, so no single task sorts the whole table.
    Rows worth 0 add nothing and need no place among each other.
    """
    from pyspark.sql.window import Window

    v, steps, by = F.col(value), [i / buckets for i in range(1, buckets)], list(by)
    cuts = df.filter(v != 0).agg(F.percentile_approx(v, steps)).first()[0] or []
    above = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]).cast("array<double>")
    cut = df.withColumn("_bucket", F.size(F.filter(above, lambda c: c > v)) + F.when(v > 0, 0).otherwise(1))
    sums = cut.groupBy(*by, "_bucket").agg(F.sum(v).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(*by, "_bucket", F.coalesce(before, F.lit(0.0)).alias("_before"))
    own = F.sum(v).over(Window.partitionBy(*by, "_bucket").orderBy(v.desc(), F.col(tie)).rowsBetween(Window.unboundedPreceding, 0))
    some, none = cut.filter(v != 0).withColumn("_own", own), cut.filter(v == 0).withColumn("_own", F.lit(0.0))
    return some.unionByName(none).join(offsets, [*by, "_bucket"]).select(
        *df.columns, (F.col("_before") + F.col("_own")).alias(name))


def percentiles(col: str | Column, ps: Iterable[float]) -> Column:
    """Exact, linearly interpolated percentiles as an array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in ps]))


def top_per_group(df: DataFrame, group: str, order: list, keys: list[str], k: int, *, rank_col: str = "rank",
                  buckets: int = 64) -> DataFrame:
    """The ``k`` first rows of each group by ``order`` with their rank,
    in two phases: the top ``k`` of each (group, hash bucket of ``keys``),
    then the top ``k`` of each group among at most ``k * buckets``
    survivors.  A group holding a large share of the rows never lands in one
    task.  Returns ``keys`` and ``rank_col``."""
    from pyspark.sql.window import Window

    b = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    first = df.withColumn("_b", b).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order))).filter(F.col("_r") <= k)
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k).select(*keys, rank_col)
