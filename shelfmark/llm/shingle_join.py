"""Documents whose sets of word shingles are nearly equal, found exactly.

Two sets with a high Jaccard similarity differ in few shingles. A hash deals all
possible shingles into segments, as many as such sets may differ in, plus one; so
some segment holds the same shingles in both sets. Sizes fall in bands, and each
band has its own number of segments. A set may also count on a segment that
differs in one shingle, which the neighbourhoods with one shingle left out reveal;
in return it may pass over another segment. Every set chooses the segments with
the fewest other sets behind them. Pairs found that way are verified on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.line_dedup import stir, stored
from shelfmark.llm.word_hash import chain, each_word

WORDS = 5
PERCENT = 80
BAND = 1.25               # largest over smallest size of a band
SPARE = 32                # one segment in so many, and two more, has neighbourhoods
SKETCH = 4                # words of 64 bits in a sketch
GROUP = 1 << 14           # sets compared in one task at most; larger groups are dealt into blocks


def band_starts(largest: int) -> np.ndarray:
    """The smallest size of every band up to the one that holds ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts, dtype=np.int64)


def differ(total: np.ndarray | int, percent: int):
    """In how many shingles two similar sets may differ, by the sum of their sizes."""
    return total * (100 - percent) // (100 + percent)


def segments_of(top: int, percent: int) -> int:
    """Number of segments of a band whose largest size is ``top``."""
    return differ(top + top * 100 // percent, percent) + 1


def with_neighbours(segments: int) -> int:
    """How many segments, the first ones, also list their neighbourhoods."""
    return min(segments, 2 + segments // SPARE)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """For some neighbouring texts at a time: the distinct shingles of ``n`` words,
    as hashes, sorted by text, and the text of each. Texts with fewer words have one."""
    for w in each_word(texts):
        size = np.bincount(w.text - w.texts.start, minlength=len(w.texts))
        ends = np.cumsum(size)
        starts, at = ends - size, np.arange(len(w.keys))
        full = at + n <= ends[w.text - w.texts.start]
        places = at[full]
        found = [chain(*(w.keys[places + i] for i in range(n)))] if len(places) else []
        text = [w.text[places]]
        for k in range(1, n):
            short = np.flatnonzero(size == k)
            if len(short):
                found.append(chain(*(w.keys[starts[short] + i] for i in range(k))))
                text.append(short + w.texts.start)
        shingles, text = np.concatenate([*found, w.keys[:0]]), np.concatenate(text)
        order = np.lexsort((shingles, text))
        shingles, text = shingles[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        yield w.texts, shingles[new], text[new]


def name_sets(shingles: np.ndarray, text: np.ndarray, texts: range) -> tuple[np.ndarray, np.ndarray]:
    """A hash that stands for the whole set of each text, and the set's size."""
    size = np.bincount(text - texts.start, minlength=len(texts))
    sums = np.append(np.uint64(0), np.cumsum(stir(shingles * np.uint64(0xC2B2AE3D27D4EB4F))))
    ends = np.cumsum(size)
    return stir((sums[ends] - sums[ends - size]) ^ size.astype(np.uint64)), size


def sketch(shingles: np.ndarray, starts: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Parities of the shingles in 256 buckets: sets differ in at least as many
    shingles as their sketches do in bits."""
    bits, out = np.uint64(1) << (shingles & np.uint64(63)), []
    for i in range(SKETCH):
        mine = np.where((shingles >> np.uint64(6)) % np.uint64(SKETCH) == i, bits, np.uint64(0))
        out.append(np.where(size > 0, np.bitwise_xor.reduceat(np.append(mine, np.uint64(0)), starts), 0) if len(starts) else starts.astype(np.uint64))
    return out


def describe(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, id, size, s0...): the name, size and sketch of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for texts, shingles, text in shingle_sets(b["text"], n):
                ids, size = name_sets(shingles, text, texts)
                sketches = sketch(shingles, np.cumsum(size) - size, size)
                columns = [b["doc_id"].slice(texts.start, len(texts)), *(pa.array(x.view(np.int64)) for x in (ids, size, *sketches))]
                yield pa.record_batch(columns, names=["doc_id", "id", "size", *SKETCHES])

    return docs.mapInArrow(run, "doc_id long, id long, size long, " + ", ".join(f"{s} long" for s in SKETCHES))


SKETCHES = [f"s{i}" for i in range(SKETCH)]
# What a row offers to others or looks for in them: a whole segment, or one with a shingle left out.
WHOLE, LESS = 1, 2
SEEK = 2                  # looked-for kinds are kept this many bits higher


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(sig, id, size, place) for every segment of every distinct set, and for the
    neighbourhoods of its first segments. A set is dealt by the rules of its own
    band and of the bands below that may hold smaller partners. ``place`` holds the
    segment, how many bands below it is, and whether a shingle was left out."""

    def rows(ids: np.ndarray, size: np.ndarray, shingles: np.ndarray, owner: np.ndarray) -> Iterator[pa.RecordBatch]:
        bands = band_starts(int(size.max()))
        own = np.searchsorted(bands, size, "right") - 1
        lowest = np.searchsorted(bands, -(-size * percent // 100), "right") - 1
        mixed = stir(shingles * np.uint64(0x9FB21C651E98DF25))
        for below in range(int((own - lowest).max()) + 1):
            used = own - below >= lowest
            band = np.where(used, own - below, 0)
            count = np.where(used, segments_of(bands[band + 1] - 1, percent), 0)
            first = np.cumsum(count) - count
            mine = used[owner]
            o, h = owner[mine], mixed[mine]
            segment = (stir(h + band[o].astype(np.uint64)) % count[o].astype(np.uint64)).astype(np.int64)
            content = np.zeros(count.sum(), dtype=np.uint64)
            np.add.at(content, first[o] + segment, h)
            near = segment < np.minimum(count, 2 + count // SPARE)[o]
            o, h, segment = o[near], h[near], segment[near]
            sets = np.concatenate([np.repeat(np.arange(len(ids)), count), o])
            segments = np.concatenate([np.arange(len(content)) - np.repeat(first, count), segment])
            left = np.concatenate([content, content[first[o] + segment] - h])
            sig = chain((band[sets] << 32 | segments).astype(np.uint64), left)
            place = segments << 5 | below << 1 | (np.arange(len(sets)) >= len(content))
            yield pa.record_batch([pa.array(x) for x in (sig.view(np.int64), ids[sets].view(np.int64), size[sets], place)], names=["sig", "id", "size", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for texts, shingles, text in shingle_sets(b["text"], n):
                ids, size = name_sets(shingles, text, texts)
                _, once = np.unique(ids, return_index=True)
                chosen = np.zeros(len(ids), dtype=bool)
                chosen[once] = size[once] > 0
                if chosen.any():
                    keep = chosen[text - texts.start]
                    yield from rows(ids[chosen], size[chosen], shingles[keep], (np.cumsum(chosen) - 1)[text[keep] - texts.start])

    return docs.select("text").mapInArrow(run, "sig long, id long, size long, place long")


def met(rows: DataFrame) -> DataFrame:
    """The rows whose signature another set has too, each once."""
    names = ["sig", "id", "size", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = None, False      # the last row, and whether one before it has its signature
        for b in batches:
            now = np.stack([b[c].to_numpy() for c in names])
            now = now if held is None else np.concatenate([held, now], axis=1)
            if now.shape[1]:
                new = np.ones(now.shape[1], dtype=bool)
                new[1:] = (now[:2, 1:] != now[:2, :-1]).any(axis=0)
                now = now[:, new]
                same = now[0, 1:] == now[0, :-1]
                keep = np.append(shared, same) | np.append(same, False)
                held, shared = now[:, -1:], bool(keep[-1])
                yield pa.record_batch([pa.array(x) for x in now[:, :-1][:, keep[:-1]]], names=names)
        if shared:
            yield pa.record_batch([pa.array(x) for x in held], names=names)

    return rows.repartition("sig").sortWithinPartitions("sig", "id").mapInArrow(run, rows.schema)


def choose_segments(cost: np.ndarray, near_cost: np.ndarray, need: int) -> np.ndarray:
    """How much each segment of a set is relied on: 0, 1 (equal segments) or 2 (or
    with one shingle more or less), ``need`` in all, at the least expected cost.
    ``cost`` has the sets met at 1, ``near_cost`` those met at 2, for the first segments."""
    second = near_cost - cost[:len(near_cost)]
    first = cost.copy()
    uneven = second < first[:len(second)]       # then both steps cost the same
    first[:len(second)][uneven] = second[uneven] = near_cost[uneven] / 2
    steps = np.argsort(np.concatenate([first, second]), kind="stable")[:need]
    return np.bincount(steps[steps < len(cost)], minlength=len(cost)) + np.bincount(steps[steps >= len(cost)] - len(cost), minlength=len(cost))


def allocate(rows: DataFrame, percent: int) -> DataFrame:
    """Choose for every set the segments by which it looks for partners.

    ``rows`` are those of ``met`` with ``whole`` and ``less``, how many sets offer
    their signature. Returns them with ``role`` instead of ``place``; rows that
    neither offer nor look for anything are left out."""
    passed = ["sig", "id", "size", "offers", *SKETCHES]

    def roles(size: int, place: np.ndarray, whole: np.ndarray, less: np.ndarray, bands: np.ndarray) -> np.ndarray:
        role = np.zeros(len(place), dtype=np.int64)
        segment, below, left_out = place >> 5, place >> 1 & 15, (place & 1).astype(bool)
        own = int(np.searchsorted(bands, size, "right")) - 1
        for b in np.unique(below):
            here = below == b
            top = int(bands[own - b + 1]) - 1
            count = segments_of(top, percent)
            near = with_neighbours(count)
            plain, rest = here & ~left_out, here & left_out
            cost, wide = np.zeros(count), np.zeros(count)
            cost[segment[plain]] = whole[plain] - (b == 0)
            wide[segment[plain]] = less[plain]
            np.add.at(wide, segment[rest], whole[rest])
            relied = choose_segments(cost, (cost + wide)[:near], int(differ(size + min(size, top), percent)) + 1)
            relied = relied[np.where(here, segment, 0)]
            if b == 0:
                role[plain] |= WHOLE
                role[rest] |= LESS
            role[plain & (relied > 0)] |= WHOLE << SEEK
            role[plain & (relied > 1)] |= LESS << SEEK
            role[rest & (relied > 1)] |= WHOLE << SEEK
        return role

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, held = band_starts(1), None

        def finish(t: pa.Table) -> pa.RecordBatch:
            nonlocal bands
            ids, size, place, whole, less = (t[c].to_numpy() for c in ("id", "size", "place", "whole", "less"))
            if size.max() >= bands[-1]:
                bands = band_starts(int(size.max()))
            starts = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids))
            role = np.concatenate([roles(int(size[a]), place[a:z], whole[a:z], less[a:z], bands) for a, z in zip(starts, starts[1:])])
            t = t.select(passed).append_column("role", pa.array(role)).filter(pa.array(role > 0)).combine_chunks()
            return t.to_batches()[0] if t.num_rows else pa.RecordBatch.from_pylist([], schema=t.schema)

        for b in batches:
            t = pa.Table.from_batches([b])
            t = t if held is None else pa.concat_tables([held, t])
            if t.num_rows:
                ids = t["id"].to_numpy()
                last = len(ids) - int(np.argmax(np.append(ids[::-1] != ids[-1], True)))   # the last set may go on
                held = t.slice(last)
                if last:
                    yield finish(t.slice(0, last))
        if held is not None and held.num_rows:
            yield finish(held)

    kinds = ", ".join(f"{c} long" for c in [*passed, "role"])
    return rows.repartition("id").sortWithinPartitions("id").mapInArrow(run, kinds)


def candidates(rows: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """(a, b) pairs of sets that share a signature by which one looks for the other
    and whose sizes and sketches allow a match.

    Only as many pairs as connect what all of them would, or, with ``every``, all
    pairs whose ``component`` differs. Groups above ``GROUP`` sets are dealt into
    blocks, and every two blocks meet in a task of their own."""
    columns = ["sig", "block", "id", "size", "role", *SKETCHES, *(["component"] if every else [])]

    def pairs_of(g: np.ndarray) -> list[np.ndarray]:
        name, size, role, own = g[2], g[3], g[4], g[5:5 + SKETCH].view(np.uint64)
        if not (role >> SEEK).any() or every and (g[-1] == g[-1][0]).all():
            return []

        def partners(at: int, left: np.ndarray) -> np.ndarray:
            limit = differ(size[left] + size[at], percent)
            ok = (np.abs(size[left] - size[at]) <= limit) & ((role[left] >> SEEK & role[at] | role[at] >> SEEK & role[left]) & 3 > 0)
            if every:
                ok &= g[-1][left] != g[-1][at]
            left, limit = left[ok], limit[ok]
            return left[np.bitwise_count(own[:, left] ^ own[:, at:at + 1]).sum(axis=0, dtype=np.int64) <= limit]

        found, left = [], np.arange(1, len(name))
        edge = [0]
        while len(left):
            if not edge:
                edge, left = [int(left[0])], left[1:]
            at = edge.pop()
            near = partners(at, left)
            found.append(np.stack([np.full(len(near), name[at]), name[near]]))
            if not every:
                left = np.setdiff1d(left, near, assume_unique=True)
                edge += near[::-1].tolist()
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def finish(t: np.ndarray) -> pa.RecordBatch:
            starts = np.append(np.flatnonzero(np.append(True, (t[:2, 1:] != t[:2, :-1]).any(axis=0))), t.shape[1])
            found = np.concatenate([np.zeros((2, 0), dtype=np.int64), *(p for a, z in zip(starts, starts[1:]) if z > a + 1 for p in pairs_of(t[:, a:z]))], axis=1)
            found = np.unique(np.sort(found, axis=0), axis=1)
            found = found[:, found[0] != found[1]]
            return pa.record_batch([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

        for b in batches:
            now = np.stack([b[c].to_numpy() for c in columns])
            now = now if held is None else np.concatenate([held, now], axis=1)
            if now.shape[1]:
                other = np.flatnonzero((now[:2] != now[:2, -1:]).any(axis=0))
                last = int(other[-1]) + 1 if len(other) else 0
                held = now[:, last:]
                if last:
                    yield finish(now[:, :last])
        if held is not None and held.shape[1]:
            yield finish(held)

    blocks = F.greatest(F.lit(1), F.ceil(F.col("offers") / GROUP).cast("int"))
    own = F.pmod(F.xxhash64("id"), blocks)
    meet = F.transform(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long")), lambda k: F.least(own, k) * (1 << 31) + F.greatest(own, k))
    dealt = rows.withColumn("block", F.explode(meet)).select(*columns)
    return dealt.repartition("sig", "block").sortWithinPartitions("sig", "block", "id").mapInArrow(run, "a long, b long").distinct()


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets (id, shingles) are as similar as asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b["x"], b["y"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch([b["a"], b["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, column: sets.select(F.col("id").alias(name), F.col("shingles").alias(column))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def read_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(id, shingles) of the ``wanted`` sets (id, doc_id), read from the texts again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for texts, shingles, text in shingle_sets(b["text"], n):
                ids, size = name_sets(shingles, text, texts)
                ends = np.cumsum(size)
                yield pa.record_batch(
                    [pa.array(ids.view(np.int64)), pa.array([shingles[z - s:z].tobytes() for z, s in zip(ends, size)], pa.binary())], names=["id", "shingles"])

    chosen = docs.join(wanted.select("doc_id"), "doc_id", "left_semi")
    return chosen.select("text").mapInArrow(run, "id long, shingles binary").join(wanted.select("id"), "id", "left_semi").dropDuplicates(["id"])


def similar_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b): verified links between distinct sets that connect what all links would."""
    rows = stored(met(signatures(docs, n, percent)))
    own, whole = F.shiftright("place", 1).bitwiseAND(F.lit(15)) == 0, F.col("place").bitwiseAND(F.lit(1)) == 0
    offers = rows.filter(own).groupBy("sig").agg(F.count(F.when(whole, 1)).alias("whole"), F.count(F.when(~whole, 1)).alias("less"))
    first = sets.groupBy("id").agg(F.min("doc_id").alias("doc_id"), *(F.first(s).alias(s) for s in SKETCHES))
    counted = rows.join(offers, "sig").withColumn("offers", F.col("whole") + F.col("less")).join(first.drop("doc_id"), "id")
    roles = stored(allocate(counted, percent))

    found, checked = None, None
    for every in (False, True):
        if every:   # a pair that stood for others may have failed: look at what is still apart
            parts = connected_components(found).select(F.col("node").alias("id"), "component")
            apart = roles.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
            pairs = candidates(apart, percent, every=True).join(checked, ["a", "b"], "left_anti")
        else:
            pairs = candidates(roles, percent)
        checked = stored(pairs)
        ids = checked.select(F.col("a").alias("id")).union(checked.select("b")).distinct()
        texts = stored(read_sets(docs, ids.join(first.select("id", "doc_id"), "id"), n))
        links = stored(verify(checked, texts, percent))
        found = links if found is None else found.union(links)
    return found


def link_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when the Jaccard similarity of their sets of shingles is
    ``percent`` or more; a component has the smallest doc_id that links lead to.
    Words are lower-cased (A-Z). A text with fewer than ``n`` words is one shingle;
    one without words, or null, has none and is linked with nothing. Repeated rows
    come back repeated. Documents without a doc_id are linked, but name no component
    that has another one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sets = stored(describe(docs, n))
    some = sets.filter("size > 0")
    parts = connected_components(similar_sets(docs, some, n, percent)).select(F.col("node").alias("of_id"), "component")
    placed = some.groupBy("id").agg(F.min("doc_id").alias("first_doc")).join(parts, F.col("id") == F.col("of_id"), "left").select(
        F.col("id").alias("of_set"), F.coalesce("component", "id").alias("component"), "first_doc")
    names = placed.join(placed.groupBy("component").agg(F.min("first_doc").alias("component_id")), "component").select("of_set", "component_id")
    linked = sets.join(names, (F.col("id") == F.col("of_set")) & (F.col("size") > 0), "left")
    return linked.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def run_shingle_join(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of three-word shingles are alike to nine tenths."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90)
