"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, fill_in_middle, mixing, quality, sharding, token_counts, toxicity
from crease.llm import repeated_lines as lines
from crease.llm import repeated_passages as passages
from crease.llm import similar_documents as similar


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8."""
    return similar.similar_documents(_table(spark, folder, "documents"), size=5, percent=80)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that at least 10 of them share, as counts and a digest."""
    done = lines.drop_repeated_lines(_table(spark, folder, "documents"), min_docs=10)
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of equal row counts, with their size and checksum."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, 24, order=["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of the item that was found."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training order over all documents that evens out the sources, using none more than twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=2.0).select("doc_id", "source", "tokens", "epoch", "place")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 13 words and more that an earlier document has."""
    done = passages.drop_repeated_passages(_table(spark, folder, "documents"), window=13)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out to measure the classifier."""
    docs, labels = (_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return _judged(toxicity.score_toxicity(docs, model), held_out, 0.7)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of the labels is held out to measure the classifier."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality_model(spark, docs, folder))
    return _judged(scores, _held_out_quality(), 0.3)


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """The classifier fitted on the labels that are not held out."""
    return quality.fit_quality(docs, _table(spark, folder, "labels").where(~_held_out_quality()))


def _held_out_quality() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents, and which are too long for a context of 512.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents arranged for infilling, as digests of the new text and of the original read back from it."""
    done = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
