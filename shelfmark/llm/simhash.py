"""Near-duplicate documents by SimHash fingerprints within a few bits.

Links are found by meeting in the middle: if two fingerprints differ in at most
2h bits, both lie within h bits of a common variant, so each emits its variants
within h bits and equal variants meet in a shuffle. An odd distance leaves one
bit over: then one of ``BLOCKS`` bit ranges is masked out, once for each range,
since at least one differing bit lies in some range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 3
SEED = 42
ALL = (1 << 64) - 1
# The bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text. ``bytes`` lower-cases A-Z only and splits at
    ASCII white space only, which is the word rule here."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of each whole text as a signed long, 0 for
    a null text or one without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py() or b"", n) for t in b["text"]), dtype=np.uint64, count=b.num_rows)
            yield pa.record_batch([b["doc_id"], pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def variants(fp: Column, max_bits: int) -> Column:
    """Keys (block, value): the fingerprint, less one block if ``max_bits`` is
    odd, with every choice of up to half of ``max_bits`` remaining bits flipped."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [ALL ^ ((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])] if max_bits % 2 else [ALL]
    bits = lambda x: F.lit(signed(x)).cast("bigint")

    def around(block: int, mask: int) -> Column:
        free = [1 << i for i in range(64) if mask >> i & 1]
        flips = [signed(sum(c)) for k in range(max_bits // 2 + 1) for c in combinations(free, k)]
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: F.struct(
            F.lit(block).alias("block"), fp.bitwiseAND(bits(mask)).bitwiseXOR(flip).alias("value")))

    return F.concat(*(around(*x) for x in enumerate(masks)))


def forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``max_bits`` connect: one for each
    fingerprint but the first of its component, instead of all pairs."""
    left, links = fps[1:], []
    edge = [fps[0]]
    while len(left):
        if not edge:
            edge, left = [left[0]], left[1:]
            continue
        at = edge.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        if near.any():
            found = left[near]
            links += [(at, x) for x in found]
            edge += list(found)
            left = left[~near]
    return links


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect the distinct fingerprints ``fp`` exactly as all
    pairs within ``max_bits`` bits would. Each link is verified."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for b in batches:
            t = np.stack([b["block"].to_numpy(), b["value"].to_numpy(), b["fp"].to_numpy()])
            t = t if carried is None else np.concatenate([carried, t], axis=1)
            new = np.flatnonzero((t[0, 1:] != t[0, :-1]) | (t[1, 1:] != t[1, :-1])) + 1
            last = new[-1] if len(new) else 0   # the last key may go on in the next batch
            carried = t[:, last:]
            yield links_of(t[2, :last], np.concatenate([[0], new[:-1]]) if last else new[:0], last)
        if carried is not None:
            yield links_of(carried[2], np.zeros(1, dtype=np.int64), carried.shape[1])

    def links_of(values: np.ndarray, starts: np.ndarray, end: int) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, end))
        two = starts[sizes == 2]
        a, b = values[two], values[two + 1]
        close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        found = np.stack([a[close], b[close]], axis=1)
        more = [
            link for s, n in zip(starts[sizes > 2], sizes[sizes > 2])
            for link in forest(values[s:s + n].view(np.uint64), max_bits)
        ]
        if more:
            found = np.concatenate([found, np.array(more, dtype=np.uint64).view(np.int64)])
        found = np.unique(found, axis=0)
        return pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    keyed = fps.select("fp", F.explode(variants(F.col("fp"), max_bits)).alias("key")).select("key.block", "key.value", "fp")
    return (
        keyed.repartition("block", "value").sortWithinPartitions("block", "value")
        .mapInArrow(run, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; the component is the smallest doc_id that links lead to. Texts without
    words have the fingerprint 0 and are linked like any other. Repeated rows
    come back repeated. A null doc_id is no component's name unless it is alone.
    """
    fps = reliable_checkpoint(fingerprints(docs, n))
    first = reliable_checkpoint(fps.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    found = connected_components(near_links(first.select("fp"), max_bits))
    root = first.join(found, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("of_fp"), F.coalesce("component", "fp").alias("root"), "first_doc")
    named = root.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    names = root.join(named, "root").select("of_fp", "component_id")
    return fps.join(names, F.col("fp") == F.col("of_fp")).select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of every group of near copies, the one with the smallest
    doc_id; of repeated rows with that id, one."""
    kept = near_duplicates(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id"))).select(*docs.columns).dropDuplicates(["doc_id"])


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
