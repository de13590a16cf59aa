"""Remove lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join on the words of lines: two lines match when their
word sets have a Jaccard similarity of ``SIMILARITY`` or more. Words are ordered
by rarity. Matching lines share one of their first (rarest) words, have similar
sizes, and meet early enough in both orders. Lines that pass these filters with
some partner are read again and verified; the later of two matching lines goes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.text import let
from shelfmark.session import scratch_path

SIMILARITY = 0.8
RARITY_BITS = 22         # words are counted in so many hash buckets (log2)
BLOCK = 1 << 14          # buckets that travel as one row
SIEVE_BITS = 27          # bits (log2) of the sieve that finds lines again
SHORT = 64               # lines of up to so many words have one sketch, longer ones two
CHUNK_BYTES = 1 << 20    # text hashed at once
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, f"lines-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def stir(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash the lines and words of whole texts (doc_id, text as binary).

    Yields for each chunk of documents: the doc_id, number and hash of every
    line that has words; and of every word its line's place among these and its
    hash. Hashes are polynomials of the bytes, taken from running sums.
    """
    up, down = powers(BASE, CHUNK_BYTES), powers(INVERSE, CHUNK_BYTES)
    for b in batches:
        texts = b["text"].fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        ids, i = b["doc_id"], 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
            x, begins = data[offsets[i]:offsets[j]], offsets[i:j] - offsets[i]
            if len(x) >= len(up):
                up, down = powers(BASE, len(x)), powers(INVERSE, len(x))
            if len(x):
                sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((x + np.uint64(1)) * up[:len(x)])])
                code = lambda a, z: stir((sums[z] - sums[a]) * down[a])
                cut = np.zeros(len(x) + 1, dtype=bool)      # a line begins
                cut[begins] = True
                cut[np.flatnonzero(x == 10) + 1] = True
                cut[-1] = False
                ink = ~WHITE[x]
                first, last = ink.copy(), ink.copy()
                first[1:] &= ~ink[:-1] | cut[1:-1]
                last[:-1] &= ~ink[1:] | cut[1:-1]
                a, z = np.flatnonzero(first), np.flatnonzero(last) + 1
                starts = np.flatnonzero(cut)
                ends = np.append(starts[1:], len(x))
                ends = ends - (x[ends - 1] == 10) * (ends > starts)
                line = np.searchsorted(starts, a, "right") - 1
                used, line = np.unique(line, return_inverse=True)
                doc = np.searchsorted(begins, starts, "right") - 1
                number = np.arange(len(starts)) - np.searchsorted(starts, begins)[doc]
                yield ids.take(pa.array(i + doc[used])), number[used], code(starts[used], ends[used]), line, code(a, z)
            i = j


def word_sets(line: np.ndarray, words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each line, rarest first: (line, word). A word's
    number starts with its rarity class, so numbers order all lines alike."""
    common = rarity[(words & np.uint64(len(rarity) - 1)).astype(np.int64)].astype(np.uint64)
    words = common << np.uint64(56) | words >> np.uint64(8)
    order = np.argsort(words)
    by_line = line[order].astype(np.uint64) << np.uint64(32) | np.arange(len(order), dtype=np.uint64)
    by_line.sort()
    order = order[(by_line & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    line, words = line[order], words[order]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (words[1:] != words[:-1])
    return line[new], words[new]


def word_rarity(texts: DataFrame) -> np.ndarray:
    """How common words are in the whole corpus, as a logarithm from 0 to 63 for
    each of a fixed number of hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, n = np.zeros(1 << RARITY_BITS, dtype=np.int64), [], 0
        for *_, words in scan(batches):
            held.append((words & np.uint64(len(counts) - 1)).astype(np.int32))
            n += len(words)
            if n > len(counts):
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
                held, n = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=len(counts))
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for block, counts in zip(b["block"].to_pylist(), b["counts"]):
                total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        level = [np.minimum(np.log2(np.maximum(c, 1)) * 2, 63).astype(np.uint8).tobytes() for c in total.values()]
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(level, pa.binary())], names=["block", "level"])

    found = texts.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(levels, "block int, level binary").toArrow()
    rarity = np.zeros(((1 << RARITY_BITS) // BLOCK, BLOCK), dtype=np.uint8)
    for block, level in zip(found["block"].to_pylist(), found["level"].to_pylist()):
        rarity[block] = np.frombuffer(level, dtype=np.uint8)
    return rarity.reshape(-1)


def prefix_length(size: np.ndarray) -> np.ndarray:
    return size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1


def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of batches sorted by their first one, cut so that no word (its
    upper half) is split."""
    held: list[np.ndarray] | None = None
    for b in batches:
        now = [c.to_numpy(zero_copy_only=False) for c in b.columns]
        held = now if held is None else [np.concatenate(p) for p in zip(held, now)]
        if len(held[0]):
            at = int(np.searchsorted(held[0], held[0][-1] >> 32 << 32, "left"))
            if at:
                yield [c[:at] for c in held]
                held = [c[at:] for c in held]
    if held is not None and len(held[0]):
        yield held


def plausible(
    word: np.ndarray, size: np.ndarray, place: np.ndarray, before: np.ndarray, even: np.ndarray, odd: np.ndarray,
) -> np.ndarray:
    """Which lines have a partner that may match and whose first common rare word
    is this one: sizes, places of the word and parity sketches allow the overlap.

    Rows are sorted by word and size. All are compared with their next
    neighbour, then with the one after it, as long as word and size permit.
    Two lines with the same word before this one have met there already. Rows
    that are found, with none but found ones ahead, need no more comparisons.
    """
    found = np.zeros(len(word), dtype=bool)
    group_end = np.searchsorted(word, word, "right")
    folded = even ^ odd
    left, step = np.arange(len(word)), 1
    while len(left):
        left = left[left + step < group_end[left]]
        right = left + step
        near = size[right] * SIMILARITY <= size[left] + 1e-9
        left, right = left[near], right[near]
        total = size[left] + size[right]
        need = np.ceil(total * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
        most = np.minimum(size[left] - place[left], size[right] - place[right])
        wide = np.bitwise_count(even[left] ^ even[right]).astype(np.int64) + np.bitwise_count(odd[left] ^ odd[right])
        apart = np.where(size[left] > SHORT, wide, np.bitwise_count(folded[left] ^ folded[right]))
        met = (before[left] == before[right]) & (place[left] > 0) & (place[right] > 0)
        ok = (most >= need) & (apart <= total - 2 * need) & ~met
        found[left[ok]] = found[right[ok]] = True
        if step & (step - 1) == 0:
            still = np.append(0, np.cumsum(~found))
            left = left[~found[left] | (still[group_end[left]] > still[left + 1])]
        step += 1
    return found


def matching_lines(texts: DataFrame, rarity: np.ndarray, lines: DataFrame, first: DataFrame) -> DataFrame:
    """(key) of the lines whose first occurrence has an earlier match.

    ``lines`` has one row for each distinct line: key, size, two parity sketches
    (of the words' low bits) and its rarest words; ``first`` has the key, doc_id
    and line of its first occurrence.
    """
    spark = texts.sparkSession

    # Two numbers share a long: word and size, and half a key and the word before.
    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = 0xFFFFFFFF
        for word_size, half_before, place, even, odd in by_word(batches):
            word = word_size >> 32
            found = plausible(word, word_size & low, place, half_before & low, even.view(np.uint64), odd.view(np.uint64))
            yield pa.record_batch(
                [pa.array(word[found], pa.int32()), pa.array(half_before[found] >> 32, pa.int32())], names=["word", "half"])

    pack = lambda high, low: F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    half = F.shiftright("key", 32)
    words = F.transform("rarest", lambda word, i: F.struct(
        word.alias("word"), F.when(i > 0, F.get("rarest", i - 1)).otherwise(0).alias("before")))
    meet = lines.select("key", "size", "even", "odd", F.posexplode(words).alias("place", "w")).select(
        pack(F.col("w.word"), F.col("size")).alias("word_size"), pack(half, F.col("w.before")).alias("half_before"),
        "place", "even", "odd")
    maybe = stored(
        meet.repartition(F.shiftright("word_size", 32)).sortWithinPartitions("word_size").mapInArrow(filtered, "word int, half int").distinct())

    # The sieve has a fixed size; lines that slip through it are dropped by the join.
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.unique((b["half"].to_numpy().view(np.uint32) >> np.uint32(32 - SIEVE_BITS)).astype(np.int64))
            byte, start = np.unique(at >> 3, return_index=True)
            yield pa.record_batch([pa.array(byte), pa.array(np.bitwise_or.reduceat(1 << (at & 7), start))], names=["byte", "bits"])

    bits = maybe.mapInArrow(sift, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    sieve = np.zeros(1 << (SIEVE_BITS - 3), dtype=np.uint8)
    sieve[bits["byte"].to_numpy()] = bits["bits"].to_numpy()
    shared = spark.sparkContext.broadcast((sieve, rarity))

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve, rarity = shared.value
        for _, _, key, line, words in scan(batches):
            at = (key >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
            keep = (sieve[at >> 3] >> (at & 7) & 1).astype(bool)
            chosen = keep[line]
            line, words = word_sets(line[chosen], words[chosen], rarity)
            rows, starts = np.unique(line, return_index=True)
            _, once = np.unique(key[rows], return_index=True)
            sets = pa.ListArray.from_arrays(pa.array(np.append(starts, len(words)), pa.int32()), pa.array(words.view(np.int64)))
            yield pa.record_batch([pa.array(key[rows].view(np.int64)), sets], names=["set_key", "words"]).take(pa.array(once))

    sets = texts.mapInArrow(read_again, "set_key long, words array<bigint>").dropDuplicates(["set_key"])
    named = first.select("key", "doc_id", "line", half.cast("int").alias("half"))   # other lines with that half do no harm
    chosen = named.join(maybe, "half").join(sets, F.col("key") == F.col("set_key")).select(
        "word", "doc_id", "line", "key", "words")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, before, gone = None, [], set()
        for b in batches:
            for w, key, words in zip(b["word"].to_pylist(), b["key"].to_pylist(), b["words"]):
                if w != word:
                    word, before = w, []
                own = frozenset(words.values.to_numpy().tolist())
                low, high = SIMILARITY * len(own) - 1e-9, len(own) / SIMILARITY + 1e-9
                if key not in gone and any(
                    low <= len(x) <= high and (both := len(own & x)) >= SIMILARITY * (len(own) + len(x) - both) - 1e-9 for x in before
                ):
                    gone.add(key)
                before.append(own)
            yield pa.record_batch([pa.array(list(gone), pa.int64())], names=["key"])
            gone = set()

    return chosen.repartition("word").sortWithinPartitions("word", "doc_id", "line").mapInArrow(verified, "key long").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): the numbers, from 0, of the lines that go."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rarity = word_rarity(texts)
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, number, key, line, words in scan(batches):
            line, words = word_sets(line, words, shared.value)
            if not len(line):
                continue
            size = np.bincount(line)
            starts = np.cumsum(size) - size
            first = np.arange(len(line)) - starts[line] < prefix_length(size)[line]
            bit = np.uint64(1) << (words & np.uint64(63))
            upper = words >> np.uint64(6) & np.uint64(1)      # which of the two sketches a word belongs to
            upper[(size <= SHORT)[line]] = 0
            sketches = [pa.array(np.bitwise_xor.reduceat(bit * (upper == side), starts).view(np.int64)) for side in (0, 1)]
            first &= words >> np.uint64(56) > 0      # a word that occurs once meets no other line
            ends = np.concatenate([[0], np.cumsum(np.bincount(line[first], minlength=len(size)))])
            rarest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[first].astype(np.uint32).view(np.int32)))
            yield pa.record_batch(
                [ids, pa.array(number, pa.int32()), pa.array(key.view(np.int64)), pa.array(size, pa.int32()), *sketches, rarest],
                names=["doc_id", "line", "key", "size", "even", "odd", "rarest"])

    every = stored(texts.mapInArrow(
        signatures, "doc_id long, line int, key long, size int, even long, odd long, rarest array<int>"))
    lines = every.groupBy("key").agg(F.min(F.struct("size", "even", "odd", "rarest")).alias("s")).select("key", "s.*")
    first = stored(every.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("s")).select("key", "s.*"))
    later = matching_lines(texts, rarity, lines, first).select(F.col("key").alias("gone"))
    marks = first.join(later, F.col("key") == F.col("gone"), "left").select(
        F.col("key").alias("first_key"), F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), "gone")
    stays = F.col("gone").isNull() & F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("line") == F.col("first_line"))
    return every.join(marks, F.col("key") == F.col("first_key")).filter(~stays).groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``text`` cleaned, and ``n_lines`` and
    ``n_removed``, its lines before and those that went.

    Lines are ordered by doc_id, then place. A line goes when any earlier line
    matches it, whether or not that one stayed. Lines without words stay, and
    texts without repeats stay as they are, null ones included. Rows with one
    doc_id count as one document and lose the same lines.
    """
    repeats = repeated_lines(docs).withColumnRenamed("doc_id", "of_doc").withColumnRenamed("lines", "gone_lines")
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone_lines")
    clean = let(split, lambda x: F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n"))
    joined = docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
    return joined.select(
        *(F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(clean).alias("text") if c == "text" else F.col(c) for c in docs.columns),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("gone_lines").isNull(), 0).otherwise(F.size("gone_lines")).cast("long").alias("n_removed"),
    )


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return drop_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
