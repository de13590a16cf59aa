"""Collocations: phrases that occur far more often than their parts do apart.

The texts are read as a weighted de Bruijn graph. An edge is a run of four words
and joins two overlapping nodes, its first three words and its last three. Only
edges are counted. What flows out of a node, and what ends in it because its
piece of text ends there, is the count of the shorter phrase. A node that all
flow leaves by one edge is folded into that edge: the longer phrase stands for it.

Phrases below the wanted count matter to no result. A first count of word pairs
shows where the graph can be cut: a rare pair ends a piece early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.line_dedup import WHITE, stored
from shelfmark.llm.word_hash import Words, chain, each_word

MIN_COUNT = 30
COVERED = 80              # a phrase goes if a longer one has this percentage of its count
TOP = 2000
STOPS = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])
GAPS = WHITE | STOPS
HELD_WORDS = 750_000      # words whose pairs or edges a task counts at once
SIEVE_BITS = 26           # bits (log2) of the sieve of frequent pairs: 8 MB
SIEVE_BLOCK = 1 << 13     # bytes of the sieve that travel as one row
SALTS = 64
END = 0                   # stands for the word after the last one of a piece
EDGE = ["w1", "w2", "w3", "w4"]


def read_words(b: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """The words of a batch (tongue, text), their hashes, which differ between
    languages, and the hash of each word with the one before it (0 at a start)."""
    tongue = b["tongue"].to_numpy().view(np.uint64)
    for w in each_word(b["text"], GAPS, STOPS):
        keys = chain(w.keys, tongue[w.text])
        pairs = np.zeros(len(keys), dtype=np.uint64)
        pairs[1:] = np.where(w.joined[1:], chain(keys[:-1], keys[1:]), 0)
        yield w, keys, pairs


def count_short(texts: DataFrame, min_count: int) -> DataFrame:
    """(key, lang, word, c): frequent words, frequent pairs of words (without
    lang and word), and for each language the number of its words (word empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def rows() -> Iterator[pa.RecordBatch]:
            keys, counts = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            words, langs = (pa.concat_arrays([h[i] for h in held]) for i in (2, 3))
            keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
            yield pa.record_batch(
                [pa.array(keys.view(np.int64)), langs.take(pa.array(at)), words.take(pa.array(at)), pa.array(np.bincount(which, counts).astype(np.int64))],
                names=["key", "lang", "word", "c"])
            del words, langs, which
            pairs, counts = np.unique(np.concatenate([h[4] for h in held]), return_counts=True)
            none = lambda kind: pa.nulls(len(pairs), kind)
            yield pa.record_batch([pa.array(pairs.view(np.int64)), none(pa.string()), none(pa.binary()), pa.array(counts)], names=["key", "lang", "word", "c"])

        size = 0
        for b in batches:
            for w, keys, pairs in read_words(b):
                if len(keys):
                    once, at, n = np.unique(keys, return_index=True, return_counts=True)
                    held.append((once, n, w.spell(at), b["lang"].take(pa.array(w.text[at])), pairs[pairs != 0]))
                    texts, of_text = np.unique(w.text, return_counts=True)
                    langs = b["lang"].take(pa.array(texts))
                    held.append((b["tongue"].to_numpy().view(np.uint64)[texts], of_text, pa.array([b""] * len(texts), pa.binary()), langs, pairs[:0]))
                    size += len(keys)
                if size > HELD_WORDS:
                    yield from rows()
                    held, size = [], 0
        if held:
            yield from rows()

    found = texts.mapInArrow(run, "key long, lang string, word binary, c long")
    return found.groupBy("key", "lang", "word").agg(F.sum("c").alias("c")).filter(
        (F.col("c") >= min_count) | (F.octet_length("word") == 0))


def pair_sieve(pairs: DataFrame) -> np.ndarray:
    """A bit for the hash of every frequent pair, of fixed size. Rare pairs that
    slip through cost time but change no count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, bits = None, np.zeros(SIEVE_BLOCK, dtype=np.uint8)
        row = lambda: pa.record_batch([pa.array([block], pa.int32()), pa.array([bits.tobytes()], pa.binary())], names=["block", "bits"])
        for b in batches:
            at = b["at"].to_numpy()
            for now in np.unique(at >> 16):
                if now != block:
                    if block is not None:
                        yield row()
                    block, bits = now, np.zeros(SIEVE_BLOCK, dtype=np.uint8)
                here = at[at >> 16 == now] & 0xFFFF
                np.bitwise_or.at(bits, here >> 3, (1 << (here & 7)).astype(np.uint8))
        if block is not None:
            yield row()

    at = pairs.select(F.shiftrightunsigned("key", 64 - SIEVE_BITS).alias("at"))
    blocks = at.repartition(F.shiftright("at", 16)).sortWithinPartitions("at").mapInArrow(run, "block int, bits binary")
    sieve = np.zeros(((1 << SIEVE_BITS) // 8 // SIEVE_BLOCK, SIEVE_BLOCK), dtype=np.uint8)
    for r in blocks.toLocalIterator():
        sieve[r["block"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return sieve.reshape(-1)


def count_edges(texts: DataFrame, sieve) -> DataFrame:
    """(w1, w2, w3, w4, c): how often four words follow each other. Where a piece
    ends, or a pair is rare, ``END`` fills the places behind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            words = [np.concatenate(x) for x in zip(*held)]
            _, at, n = np.unique(chain(*words), return_index=True, return_counts=True)
            return pa.record_batch([*(pa.array(x[at].view(np.int64)) for x in words), pa.array(n)], names=[*EDGE, "c"])

        for b in batches:
            for _, keys, pairs in read_words(b):
                at = (pairs >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
                on = (pairs != 0) & (sieve.value[at >> 3] >> (at & 7) & 1).astype(bool)
                keys, on = np.append(keys, np.zeros(3, dtype=np.uint64)), np.append(on, np.zeros(3, dtype=bool))
                first = np.flatnonzero(on[1:])
                third = on[first + 2] if len(first) else on[:0]
                fourth = third & on[np.minimum(first + 3, len(on) - 1)]
                held.append((keys[first], keys[first + 1], np.where(third, keys[np.minimum(first + 2, len(keys) - 1)], END),
                             np.where(fourth, keys[np.minimum(first + 3, len(keys) - 1)], END)))
                size += len(first)
                if size > HELD_WORDS:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    found = texts.mapInArrow(run, "w1 long, w2 long, w3 long, w4 long, c long")
    return found.groupBy(*EDGE).agg(F.sum("c").alias("c"))


def phrase_counts(edges: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(words, a, folded) for all frequent phrases of one to four words. ``folded``
    marks those that one longer phrase with the same count continues."""

    def node(flow: DataFrame, size: int) -> DataFrame:
        """Counts of the first ``size`` words: what flows on and what ends there."""
        onward = F.max(F.when(F.col(EDGE[size]) != END, F.col("c")))
        return flow.filter(F.col(EDGE[size - 1]) != END).groupBy(*EDGE[:size]).agg(F.sum("c").alias("n"), onward.alias("most"))

    three = stored(node(edges, 3))
    # Pieces of two words never reached a node of three.
    two = node(three.select(*EDGE[:3], F.col("n").alias("c")).union(edges.filter(F.col("w3") == END).select(*EDGE[:3], "c")), 2)
    of = lambda flow, size, count, folded: flow.filter(F.col(count) >= min_count).select(
        F.array(*EDGE[:size]).alias("words"), F.col(count).alias("a"), folded.alias("folded"))
    whole, alone = F.coalesce(F.col("most") == F.col("n"), F.lit(False)), F.lit(False)
    return of(edges.filter(F.col("w4") != END), 4, "c", alone).union(of(three, 3, "n", whole)).union(of(two, 2, "n", whole)).union(
        words.select(F.array("key"), "c", F.lit(True)))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of two to four words of every language.

    ``docs`` has text and lang; a null text has no words, a null lang is ``und``.
    Phrases lie within pieces of text, which end at ``.,;:!?`` and line breaks.
    Returns lang, rank, phrase, a (its count), l and r (the counts of its parts at
    the cut with the lowest score), n (all words of the language) and score.
    Repeated rows count each time.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("tongue"), lang.alias("lang"), F.col("text").cast("binary").alias("text"))
    short = stored(count_short(texts, min_count))
    words = short.filter(F.octet_length("word") > 0)
    sieve = texts.sparkSession.sparkContext.broadcast(pair_sieve(short.filter("word is null")))
    known = stored(phrase_counts(stored(count_edges(texts, sieve)), words, min_count))

    size, long = F.size("words"), lambda x: F.col(x).cast("decimal(20,0)")
    parts = lambda x: known.select(F.col("words").alias(f"{x}_words"), F.col("a").alias(x))
    cuts = known.filter(~F.col("folded")).select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    best = cuts.join(parts("l"), F.col("left") == F.col("l_words")).join(parts("r"), F.col("right") == F.col("r_words")).withColumn(
        "score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = [(n, i) for n in (2, 3) for i in range(1, 4)]
    longer = known.filter(size > 2).select(F.col("a").alias("cover"), F.explode(F.filter(
        F.array(*(F.slice("words", i, n) for n, i in inside)), lambda x: (F.size(x) > 1) & (F.size(x) < size))).alias("part"))
    cover = longer.groupBy("part").agg(F.max("cover").alias("cover"))
    kept = best.join(cover, F.col("words") == F.col("part"), "left").filter(
        F.col("cover").isNull() | (100 * long("cover") < COVERED * long("a"))).select("words", "a", "cut.*")

    spelled = kept.select("words", F.posexplode("words").alias("at", "key")).join(words, "key").groupBy("words").agg(
        F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("w"))
    totals = short.filter(F.octet_length("word") == 0).select(F.col("lang").alias("of_lang"), F.col("c").alias("n"))
    phrases = kept.join(spelled.withColumnRenamed("words", "of_words"), F.col("words") == F.col("of_words")).select(
        "lang", F.array_join("w.word", " ").alias("phrase"), "a", "l", "r", "score")
    return first_rows(phrases, top).join(totals, F.col("lang") == F.col("of_lang")).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def first_rows(phrases: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language, picked in shares of it first."""
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    some = phrases.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)


def run_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all documents."""
    found = mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("long"))
