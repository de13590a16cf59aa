"""Whitened embeddings: principal components with unit variance and no correlation.

Tasks add up the covariance; its size depends on the dimension alone. Its
eigenvectors are found in single precision and then refined by matrix products in
double precision (the iteration of Ogita and Aishima). Eigenvalues that lie too
close together for that step are told apart by small eigenproblems of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import reliable_checkpoint

SCALE = 256
COMPONENTS = 4
ROUNDS = 20
EXACT = 5e-16                 # rounding error of double precision in a matrix with entries up to 1
LARGEST = float(1 << 62)      # scaled components beyond it have no whole number


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``x`` = floor(256 * component) for vectors whose components are all finite.
    The others take no part, nor do those of another length than most vectors."""
    parts = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) < LARGEST, F.lit(False)))
    found = vectors.filter(F.col("embedding").isNotNull() & finite)
    usual = found.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return found.filter(F.size("embedding") == (usual["d"] if usual else 0)).withColumn("x", parts)


def matrix(x: pa.Array, d: int) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def covariance(fit: DataFrame, d: int, n: int, mean: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the rows ``x``, or of their projections, centred first. Each
    task sends one matrix, a row at a time, and Spark adds them up."""
    width = d if project is None else project.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            c = matrix(b["x"], d) - mean
            c = c if project is None else c @ project
            total += c.T @ c
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], names=["i", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for i, row in zip(b["i"].to_pylist(), b["row"]):
                total[i] = total.get(i, 0) + np.frombuffer(row.as_buffer())
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())], names=["i", "row"])

    # Rows in a fixed order, so that reruns add the same numbers in the same order.
    sums = fit.select("x").mapInArrow(partial, "i int, row binary").repartition("i").sortWithinPartitions("i", "row").mapInArrow(add, "i int, row binary")
    v = np.zeros((width, width))
    for r in sums.toLocalIterator():
        v[r["i"]] = np.frombuffer(r["row"])
    return (v + v.T) / (2 * n)


def eigen(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors."""
    size = float(np.abs(v).max(initial=0.0)) or 1.0
    a = v / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    unit, exact = np.eye(len(a)), EXACT * len(a)
    for _ in range(ROUNDS):
        r, s = unit - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        e = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(e)
        if max(np.abs(off).max(initial=0.0), np.abs(r).max(initial=0.0)) < exact:
            break
        close = 2 * (np.linalg.norm(off) + np.linalg.norm(a) * np.linalg.norm(r))
        gap = e[None, :] - e[:, None]
        apart = np.abs(gap) > close
        x = x + x @ np.where(apart, (s + e[None, :] * r) / np.where(apart, gap, 1.0), r / 2)
        x = part_clusters(a, x, e, close)
    e = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-e, kind="stable")
    return e[order] * size, x[:, order]


def part_clusters(a: np.ndarray, x: np.ndarray, e: np.ndarray, close: float) -> np.ndarray:
    """Turn the vectors of each run of close eigenvalues into eigenvectors of the
    matrix seen by them alone. Less its middle, that small matrix has room in
    single precision for differences that the whole one has not."""
    order = np.argsort(e)
    runs = np.split(order, np.flatnonzero(np.diff(e[order]) > close) + 1)
    for run in (r for r in runs if len(r) > 1):
        q = np.linalg.qr(x[:, run])[0]
        own = q.T @ (a @ q - e[run].mean() * q)
        if np.abs(own - np.diag(np.diag(own))).max() > EXACT:
            own = (own + own.T) / (2 * np.abs(own).max())
            turn = np.linalg.eigh(own.astype(np.float32))[1].astype(np.float64)
            q = q @ np.linalg.qr(turn)[0]
        x[:, run] = q
    return x


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - S) ** 2 of every row, exact; none where it passes 64 bits."""
    most = max((abs(s) for s in sums), default=0) + n * int(np.abs(x).max(initial=0))
    if most ** 2 * len(sums) < 1 << 63:
        return ((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the first principal components, scaled to variance 1.

    ``vectors`` has vec_id and embedding. The fit uses every distinct vector once.
    Null vectors, those with a null or non-finite component and those of another
    length than most take no part. Returns for each vector and component: n (distinct
    vectors), deviation, whitened (null where the component has no variance),
    explained (share of the variance) and identity_error, the largest difference of
    the whitened covariance from the identity. An empty table gives an empty result;
    repeated rows come back repeated.
    """
    x = reliable_checkpoint(whole_numbers(vectors.select("vec_id", "embedding")).select("vec_id", "x"))
    fit = reliable_checkpoint(x.select("x").distinct())
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    wide = fit.first()
    d = len(wide["x"]) if wide else 0
    if not d:
        return x.sparkSession.createDataFrame([], schema)
    each = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    rows = sorted(each.toLocalIterator(), key=lambda r: r["i"])
    n, sums = rows[0]["n"], [int(r["s"]) for r in rows]
    mean = np.array([s / n for s in sums])

    v = covariance(fit, d, n, mean)
    e, vectors_of = eigen(v)
    k = min(components, d)
    varies = e[:k] > max(float(e[0]), 0.0) * d * np.finfo(np.float64).eps
    project = vectors_of[:, :k] / np.sqrt(np.where(varies, e[:k], np.inf))
    whitened = covariance(fit, d, n, mean, project)
    error = float(np.abs(whitened - np.diag(varies)).max())
    explained = e[:k] / (np.trace(v) or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = matrix(b["x"], d)
            values = (own - mean) @ project
            repeat = lambda a: pa.array(np.repeat(np.arange(b.num_rows), k)) if a is None else a.take(repeat(None))
            yield pa.record_batch([
                repeat(b["vec_id"]), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), b.num_rows)), pa.array([n] * (k * b.num_rows), pa.int64()),
                repeat(pa.array(deviations(own, n, sums), pa.int64())), pa.array(values.reshape(-1), mask=np.tile(~varies, b.num_rows)),
                pa.array(np.tile(explained, b.num_rows)), pa.array([error] * (k * b.num_rows), pa.float64()),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, schema)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
