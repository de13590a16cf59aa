"""Mix sources to target weights.

The words of each source are packed into fixed-length blocks. Every source gets
a number of draws that matches its target; each draw falls into a random output
shard, so a source's counts per shard are multinomial. A source's n-th draw
takes the block at place n of a pseudorandom permutation of its blocks, one
permutation after the other, so no block is taken again before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.text import let, word_count
from shelfmark.session import reliable_checkpoint

BLOCK_WORDS = 128
MAX_REPEATS = 3          # a source is taken at most so many times over
WEIGHTS = (1, 2, 3)      # of the sources in name order, repeating
SHARD_SLOTS = 8192       # mean number of blocks in an output shard
SALTS = 1024             # parts in which a source is counted through
DRAWS_PER_ROW = 4096
SHUFFLE_ROUNDS = 16
SEED = 17


def pack(sized: DataFrame) -> DataFrame:
    """Add ``start``, the place of a row's first word among all words of its
    source, to a table with doc_id, source and size.

    Rows are put into ``SALTS`` parts by hash, counted through within each part,
    and shifted by the sizes of the parts before, so that a source with most of
    the rows is spread over many tasks. Of rows with words, (source, start) is
    unique, repeated rows included.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    part = F.pmod(F.xxhash64(F.lit("part"), F.col("doc_id")), F.lit(SALTS))
    salted = sized.withColumn("part", part)
    parts = salted.groupBy("source", "part").agg(F.sum("size").alias("part_size")).select(
        F.col("source").alias("part_source"), F.col("part").alias("part_id"),
        F.coalesce(F.sum("part_size").over(before(Window.partitionBy("source").orderBy("part"))), F.lit(0)).alias("shift"),
    )
    inner = F.coalesce(F.sum("size").over(before(Window.partitionBy("source", "part").orderBy("doc_id", "size"))), F.lit(0))
    return (
        salted.withColumn("inner", inner)
        .join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_id")))
        .withColumn("start", F.col("shift") + F.col("inner"))
        .drop("part", "part_source", "part_id", "shift", "inner")
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, target): the words to take from each source.

    Sources in code-point order (null last) weigh ``WEIGHTS`` and share the size
    of the corpus. A target stops at ``MAX_REPEATS`` times its source's size and
    the rest is shared again. In order of size per weight the capped sources
    come first, so running totals give the level at which the others settle.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    s = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to = fill.rowsBetween(Window.unboundedPreceding, -1)
    cap = (MAX_REPEATS * F.col("source_size")).cast("double")
    level = F.try_divide(
        F.sum("source_size").over(everything) - MAX_REPEATS * F.coalesce(F.sum("source_size").over(up_to), F.lit(0)),
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)),
    )
    s = s.withColumn("place", F.row_number().over(fill)).withColumn("level", level)
    settled = F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct("place", "level"))).over(everything)["level"]
    return s.withColumn("settled", settled).select(
        "source", "source_size", F.least(F.coalesce(F.col("settled") * F.col("weight"), cap), cap).alias("target"))


def permuted(place: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0..n-1, chosen by ``key`` (swap-or-not
    shuffle: each round pairs places up and swaps a random half of the pairs)."""

    def swap(x: Column, r: Column) -> Column:
        return let(F.pmod(F.pmod(F.xxhash64(key, r), n) + n - x, n), lambda y: F.when(
            F.pmod(F.xxhash64(key, r, F.greatest(x, y)), F.lit(2)) == 0, y).otherwise(x))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), place, swap)


def draw_blocks(targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix: one row per slot (shard, source, block), blocks numbered from 0."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    draws = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("long"), MAX_REPEATS * blocks)
    t = targets.filter("source_size > 0").select("source", blocks.alias("blocks"), draws.alias("draws"))
    shards = F.greatest(F.ceil(F.sum("draws").over(Window.partitionBy()) / SHARD_SLOTS), F.lit(1))
    rows = t.withColumn("shards", shards).filter("draws > 0").withColumn(
        "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(DRAWS_PER_ROW).cast("long"))))
    # A fixed number of partitions: the few rows grow a thousandfold after they are dealt out.
    partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = rows.repartition(partitions, "source", "first").withColumn(
        "draw", F.explode(F.sequence("first", F.least(F.col("first") + DRAWS_PER_ROW, F.col("draws")) - 1)))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    return n.select(
        F.pmod(F.xxhash64(F.lit(seed), "source", "draw"), F.col("shards")).alias("shard"),
        "source",
        permuted(F.pmod("draw", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), F.col("source"), turn)).alias("block"),
    )


def taken_spans(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """Join packed rows with the drawn blocks by block index: (source, start,
    first, words, times) for every part of a row that lies in a drawn block,
    ``first`` counted from the row's own first word."""
    start, size = F.col("start"), F.col("size")
    pieces = placed.filter("size > 0").select("source", "start", "size", F.explode(
        F.sequence(F.floor(start / BLOCK_WORDS), F.floor((start + size - 1) / BLOCK_WORDS))).alias("piece"))
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times")).withColumnRenamed("source", "from_source")
    times = times.hint("merge")   # grows with the corpus, so it is never broadcast
    begin = F.greatest(F.col("piece") * BLOCK_WORDS, start)
    end = F.least((F.col("piece") + 1) * BLOCK_WORDS, start + size)
    return pieces.join(
        times, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("piece") == F.col("block"))
    ).select("source", "start", (begin - start).alias("first"), (end - begin).alias("words"), "times")


def on_row(spans: DataFrame) -> tuple[DataFrame, Column]:
    """``spans`` renamed for a join with packed rows, and the condition."""
    other = spans.withColumnRenamed("source", "span_source").withColumnRenamed("start", "span_start").hint("merge")
    return other, F.col("source").eqNullSafe(F.col("span_source")) & (F.col("start") == F.col("span_start")) & (F.col("size") > 0)


def mix_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of each document (doc_id, source, text).

    Returns doc_id, size, source_size, target and taken. A null text has size 0
    and is never taken; a source without words has the target 0; repeated rows
    are packed and taken on their own.
    """
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = reliable_checkpoint(source_targets(sized))
    placed = pack(sized)
    spans, same_row = on_row(
        taken_spans(placed, draw_blocks(targets, seed)).groupBy("source", "start")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    of = targets.withColumnRenamed("source", "target_source")
    return (
        placed.join(spans, same_row, "left")
        .join(of, F.col("source").eqNullSafe(F.col("target_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document comes once for every time that the mix takes some of its blocks;
    each copy's text holds the blocks taken that time, with the white space
    before each word. Fully taken copies keep their text as it is. ``n_chars``,
    where present, is counted again.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = reliable_checkpoint(source_targets(sized.select("source", "size")))
    slots = draw_blocks(targets, seed)
    narrow = pack(sized.select("doc_id", "source", "size"))
    spans, same_row = on_row(
        taken_spans(narrow, slots).groupBy("source", "start")
        .agg(F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("spans")))
    copies = pack(sized).join(spans, same_row).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max("spans.times")))
    ).withColumn("here", F.filter("spans", lambda s: s["times"] >= F.col("copy")))
    taken = F.aggregate("here", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    cut = let(F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), lambda tokens: F.array_join(
        F.flatten(F.transform("here", lambda s: F.slice(tokens, (s["first"] + 1).cast("int"), s["words"].cast("int")))), ""))
    out = copies.withColumn("mixed", F.when(taken == F.col("size"), F.col("row.text")).otherwise(cut))
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_sizes(spark.read.parquet(f"{root}/documents.parquet"))
