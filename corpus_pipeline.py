"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, root) and works on all that the stage before it
kept. ``root`` is the folder of the input tables; the labels that the quality
rules learn from lie there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import bpe, line_dedup, mixing, quality, simhash
from shelfmark.llm.text import NOT_WHITE
from shelfmark.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that neither the base rule nor a learned rule rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without lines seen before; documents of nothing else go."""
    cleaned = line_dedup.drop_repeats(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(NOT_WHITE))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.keep_first(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target shares, by leaving out or repeating blocks."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``text`` as packed token ids."""
    return bpe.encode(docs, bpe.load()).withColumn("n_tokens", F.floor(F.length("tokens") / 4))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", without_near_copies),
    ("source mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``. Every stage's table stays in the shared
    checkpoint folder, from which a stopped run can be taken up again."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
