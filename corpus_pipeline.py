"""From raw documents to training shards.

Junk goes first, then near copies and leaked benchmark items.  What is left is
mixed so that large sources do not drown out small ones, and dealt to shards
in a reproducible random order.  Every stage works on all rows that the one
before kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, mixing, quality, sharding, similar_documents
from crease.llm.queries import quality_model
from crease.llm.scratch import Scratch

SHARDS = 24


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line classifier does not reject."""
    return quality.keep_good(docs, quality_model(spark, docs, folder), threshold=0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return similar_documents.keep_one_per_group(docs, size=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def even_out_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of small sources a second time where the mix asks for it."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows with their shard and slot."""
    return sharding.assign_shards(docs, SHARDS, order=[F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))])


STAGES = [
    ("quality", drop_junk),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", even_out_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table ``documents`` of ``folder``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
