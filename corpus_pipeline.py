"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps with their
columns; the last one returns the packed pieces. Documents may hold nulls in any column
and repeated rows; an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from thermoflow.llm import line_dedup, mixing, packing, simhash, toxicity
from thermoflow.llm.common import stored, unused


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model of the folder's labelled documents."""
    score = toxicity.toxicity(toxicity.trained(spark, data_dir), F.col("text"))
    return docs.where(score < toxicity.THRESHOLD)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand in ten or more documents from all but the first; the documents stay.

    So one copy of a text survives, however many there are.
    """
    return line_dedup.without_common_lines(docs, keep_first=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the smallest id.

    A document without an id is known by its text and gives way to those with one.
    """
    by_text = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND((1 << 62) - 1) + (1 << 62)
    key, = unused(docs, "_key")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), by_text))
    kept = simhash.near_duplicates(keyed, key).select(F.col("component_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that no source dominates, in mixed order.

    Documents of one block are ordered by hash, so blocks of any size are spread over tasks.
    """
    return mixing.mixed(docs).orderBy("_at", F.xxhash64("_epoch", "doc_id", "text")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
