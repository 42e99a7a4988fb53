"""Search for benchmark items inside documents.

Containment of a short item in a long document cannot be read from two
signatures of equal length, so only the items get MinHash sketches and the
documents are streamed past them.  Items are partitioned by size, and every
partition keeps as many of its items' smallest shingle hashes as it takes
that a contained item cannot be missed.  Candidates are verified on all
shingles.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.scratch import Scratch, broadcast_if_small


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 5,
               percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_found, n_shingles`` for every item found in a document.

    An item is found when the document has at least ``percent`` % of the
    item's distinct ``size``-word shingles.  Words are runs of letters and
    digits in lower case, so punctuation and line breaks do not hide a copy.
    Items of fewer than ``size`` words are too short to tell and are not
    searched; null and empty texts find nothing and are found nowhere.  Rows
    that repeat an id count as one document or item, and rows with a null id
    take no part.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text")).where("doc_id IS NOT NULL")
    wanted = items.select(F.col(item_col).cast("long").alias("item_id"),
                                       F.col(item_text_col).cast("string").alias("text")).where("item_id IS NOT NULL")
    wanted = scratch.save(_shingles(wanted, size).distinct())
    hits = _matches(texts, _sketches(wanted, percent), size).groupBy("doc_id", "item_id").agg(
        F.count(F.lit(1)).alias("hits"), F.first("enough").alias("enough"))
    candidates = scratch.save(hits.where("hits >= enough").select("doc_id", "item_id"))

    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles"))
    parts = wanted.join(candidates.select("item_id").distinct(), "item_id", "left_semi").join(sizes, "item_id")
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (_matches(suspects, scratch.save(parts), size).groupBy("doc_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_found"), F.first("n_shingles").alias("n_shingles"))
            .where(F.col("n_found") * 100 >= F.col("n_shingles") * percent))


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no item is found, with all their columns."""
    key = options.get("id_col", "doc_id")
    found = Scratch(docs.sparkSession, "remove_contaminated").save(
        find_items(docs, items, **options).select(F.col("doc_id").alias("_found")).distinct())
    return docs.join(broadcast_if_small(found), F.col(key).cast("long") == F.col("_found"), "left_anti")


def _shingles(texts: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by one row per run of ``size`` words, as its hash in ``shingle``."""
    keep = [c for c in texts.columns if c != "text"]
    words = texts.select(*keep, F.split(F.trim(F.regexp_replace(
        F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ").alias("words")).where(F.size("words") >= size)
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - size),
                       lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(size))))
    return words.select(*keep, F.explode(runs).alias("shingle"))


def _sketches(wanted: DataFrame, percent: int) -> DataFrame:
    """The smallest shingle hashes of every item, as many as its size partition keeps.

    An item of ``n`` shingles that is contained may lack ``allowed = n * (100
    - percent) / 100`` of them.  Its partition, all items up to the next power
    of two, keeps more hashes than that, so at least ``enough`` of them show up.
    """
    ranked = wanted.groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    n = F.size("all")
    upper = F.pow(F.lit(2), F.ceil(F.log2(n)))
    kept = F.least(n, (2 * F.floor(upper * (100 - percent) / 100) + 4).cast("int"))
    allowed = F.floor(n * (100 - percent) / 100)
    return ranked.select("item_id", F.explode(F.slice("all", F.lit(1), kept)).alias("shingle"),
                         (kept - allowed).alias("enough"))


def _matches(texts: DataFrame, shingles: DataFrame, size: int) -> DataFrame:
    """Distinct shingles that each document shares with each item."""
    found = _shingles(texts, size)
    return found.join(broadcast_if_small(shingles), "shingle").dropDuplicates(["doc_id", "item_id", "shingle"])
