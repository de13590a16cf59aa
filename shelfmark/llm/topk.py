"""Exact top-k search by reading sorted lists, without random access.

Every dimension is a list of the candidates sorted by their component. A query
reads all lists from its better end (the top for a positive component, the
bottom for a negative one) to the same depth. What was read gives a lower and an
upper bound of every candidate's inner product; reading stops when few
candidates' upper bounds reach the k-th best lower bound, and only theirs are
resolved exactly. Candidates lie in shards and queries in blocks, which meet as
groups of bounded size; numpy handles a block of queries at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
SHARD_ROWS = 8192        # candidates in a group, on average
QUERY_ROWS = 2048        # queries in a group, on average
AT_ONCE = 256            # queries bounded together
DEPTHS = (0.25, 0.5, 0.75)   # shares of the lists read before bounds are compared
FEW = 0.05               # share of candidates that may be left to resolve


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as a long; null for a vector that
    is null or holds a null or non-finite component."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows, filled up with zeros to ``width``."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best candidates of every query, as (query row, candidate row, score)."""
    n = len(ids)
    place = np.empty(x.shape, dtype=np.int64)       # of each candidate in each list, from the bottom
    order = np.argsort(x, axis=0, kind="stable")
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    low, high = x.min(axis=0), x.max(axis=0)
    sorted_x = np.take_along_axis(x, order, axis=0)
    own = ids[:, None] == query_ids[None, :]
    plus, minus = np.maximum(q, 0).T, np.minimum(q, 0).T     # dimensions x queries
    upper = lower = None
    open_queries, found = np.arange(len(query_ids)), []
    for depth in (*DEPTHS, 1.0):
        read = max(1, round(n * depth))
        top, bottom = place >= n - read, place < read
        p, m, mine = plus[:, open_queries], minus[:, open_queries], own[:, open_queries]
        known = (x * top) @ p + (x * bottom) @ m
        if depth < 1.0:
            # An unread component is no better than the last one read, and no worse than the list's other end.
            lower = known + (~top * low) @ p + (~bottom * high) @ m
            upper = known + (~top * sorted_x[n - read]) @ p + (~bottom * sorted_x[read - 1]) @ m
        else:
            lower = upper = known
        lower = np.where(mine, -np.inf, lower)
        bar = np.partition(lower, max(n - k, 0), axis=0)[max(n - k, 0)]
        able = (upper >= bar) & ~mine
        done = np.flatnonzero((able.sum(axis=0) <= max(FEW * n, 4 * k)) | (depth == 1.0))
        rows, cols = np.nonzero(able[:, done].T)[::-1]
        if len(rows):
            queries = open_queries[done[cols]]
            score = np.einsum("ij,ij->i", x[rows].astype(np.int64), q[queries].astype(np.int64))
            best = np.lexsort((ids[rows], -score, queries))
            _, first, size = np.unique(queries[best], return_index=True, return_counts=True)
            best = best[np.arange(len(best)) - np.repeat(first, size) < k]
            found.append((queries[best], rows[best], score[best]))
        open_queries = np.delete(open_queries, done)
        if not len(open_queries):
            break
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the largest
    inner product for every query, ties to the smaller vec_id.

    Both tables hold vec_id and ``v``, an array of longs. A candidate with the
    query's own vec_id is left out; queries with fewer candidates get all.
    Missing components count as 0. Rows with a null id or vector take no part,
    and of rows with one vec_id the largest vector counts. Scores must fit into
    53 bits.
    """
    once = lambda df: df.filter("vec_id is not null and v is not null").groupBy("vec_id").agg(F.max("v").alias("v"))
    given, asked = once(vectors), once(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = given.select(place(shards).alias("shard"), every(blocks).alias("block"), "vec_id", "v")
    right = asked.select(every(shards).alias("shard"), place(blocks).alias("block"), "vec_id", "v")

    def run(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and wanted.num_rows:
            width = max(max(pc.max(pc.list_value_length(t["v"])).as_py() for t in (candidates, wanted)), 1)
            ids, query_ids = candidates["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
            x, q = matrix(candidates["v"], width), matrix(wanted["v"], width)
            for i in range(0, len(q), AT_ONCE):
                a, b, score = search(ids, x, query_ids[i:i + AT_ONCE], q[i:i + AT_ONCE], k)
                found.append((query_ids[i:i + AT_ONCE][a], ids[b], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector among all others."""
    v = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("v"))
    return top_k(v, v.filter("vec_id % 50 = 0"))
