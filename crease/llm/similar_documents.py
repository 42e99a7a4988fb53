"""Exact Jaccard self-join of documents on word shingles, grouped into components.

The join uses adaptive multi-match prefixes.  Every document sorts its
shingles from rare to frequent.  Two sets that overlap enough must share a
shingle among their rarest ones (the prefix); lengthening both prefixes by
``m - 1`` shingles means that they must share at least ``m`` there.  Each
document picks the ``m`` for which looking up its prefix and verifying the
expected candidates costs least, so documents made of frequent phrases ask for
more evidence before anything is verified.

Groups of copies never turn into pairs:

* documents with equal shingle sets become one node first;
* every node is verified against one of its candidates first, and pairs that
  these links already connect need no look;
* a prefix shingle that very many nodes share marks a family of near copies.
  Families are compared block against block, and each comparison returns a
  spanning forest of the links it finds, not all of them.

No link is lost: a pair whose prefixes share such a frequent shingle meets in
its family, every other pair meets in the shingle join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.scratch import Scratch, with_ids, without_ids
from crease.llm.shingles import mix, shingle_set

#: Most shingles whose frequency is sent to the tasks: the most frequent ones.
FREQUENT_SHINGLES = 1 << 20
#: Nodes that share one prefix shingle before they are compared as a family.
FAMILY_NODES = 100
#: Mean number of nodes in one block of a family.
BLOCK_NODES = 400
#: Longest prefix extension as a share of the set, and the cost of comparing
#: one shingle of a candidate, in lookups.
LONGEST_EXTENSION = 1 / 16
COMPARE_COST = 1 / 200


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``size``-word shingles (A-Z lower-cased).  ``component_id``
    is the smallest id that can be reached over links.  A text with fewer
    words than ``size`` is one shingle; null, empty and blank texts have none
    and stay alone.  Rows that repeat an id or have a null id are kept, one
    output row each.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "similar_documents")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    signatures = scratch.save(_signatures(texts, _frequent_shingles(texts, size, scratch),
                                          size, percent))
    buckets = scratch.save(_shared_prefixes(signatures))
    hot, cold = buckets.where(F.col("nodes") >= FAMILY_NODES), buckets.where(F.col("nodes") < FAMILY_NODES)
    pairs = scratch.save(_candidates(cold, percent))
    blocks = scratch.save(_family_blocks(hot, percent, scratch))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(blocks.select("node"))
    sets = scratch.save(_sets(texts, signatures, needed, size, scratch))
    links = scratch.save(_verified(_one_partner(pairs), sets, percent)
                         .union(_family_links(blocks, sets, percent)))
    members = connected_components(links, scratch)
    rest = _verified(_apart(pairs, members), sets, percent)
    members = connected_components(rest.union(members), scratch)
    nodes = signatures.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = nodes.join(members, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("node", "component_id")
    return signatures.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id names their component, with all their columns.

    Of rows that repeat an id one stays.  Rows without an id stay as they are.
    """
    scratch = Scratch(docs.sparkSession, "keep_one_per_group")
    found = scratch.save(similar_documents(docs, id_col, **options).where("doc_id IS NOT NULL")
                         .groupBy(F.col("doc_id").alias("_id"))
                         .agg(F.max(F.col("doc_id") != F.col("component_id")).alias("_copy"),
                              F.count(F.lit(1)).alias("_rows")).where("_copy OR _rows > 1"))
    repeated = scratch.save(found.where("NOT _copy").select("_id"))
    return without_ids(docs, id_col, found).unionByName(
        with_ids(docs, id_col, repeated).dropDuplicates([id_col]))


def _frequent_shingles(texts: DataFrame, size: int, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """Sorted frequent shingles and their counts over all documents.

    Tasks count what repeats among their own documents, Spark adds the counts
    up.  The counts only order the shingles, so missing a few single uses
    cannot change the result.  How often a shingle must be used to be listed
    depends on how many others are, not on the size of the corpus: phrases
    that the list misses could stand in prefixes and tie unlike documents into
    one family.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), size) for t in batch.column(0)]
            shingle, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield _batch(shingle=shingle[n > 1].view(np.int64), n=n[n > 1])

    counts = scratch.save(texts.select("text").mapInArrow(count, "shingle long, n long")
                          .groupBy("shingle").agg(F.sum("n").alias("n")))
    level = F.floor(F.log2("n"))
    least, listed = 1, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        listed += row["count"]
        if listed > FREQUENT_SHINGLES:
            least = row["level"] + 1
            break
    top = counts.where(level >= least).toArrow()
    shingle = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top["n"].to_numpy()[order]


def _signatures(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], size: int,
                percent: int) -> DataFrame:
    """Per document: set size, node (a hash of the set), required matches and prefix."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in batches:
            rows = [_signature(shingle_set(t.as_py(), size), known, counts, percent)
                    for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))))],
                ["doc_id", "n_shingles", "node", "matches", "prefix"])

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, node long, matches int, prefix array<long>")


def _signature(shingles: np.ndarray, known: np.ndarray, counts: np.ndarray, percent: int) -> tuple:
    n = len(shingles)
    if not n:
        return 0, 0, 0, []
    count = np.ones(n)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        count = np.where(known[at] == shingles, counts[at], 1)
    order = np.lexsort((mix(shingles), count))
    overlap = -(-percent * n // 100)
    longest = max(1, int(n * LONGEST_EXTENSION))
    lookups = np.cumsum(count[order[:n - overlap + longest]])[n - overlap:]
    tries = np.arange(1, longest + 1)
    matches = int(np.argmin(lookups * (1 + n * COMPARE_COST / tries))) + 1
    node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
    return n, node, matches, shingles[order[:n - overlap + matches]].view(np.int64)


def _shared_prefixes(signatures: DataFrame) -> DataFrame:
    """Prefix shingles that at least two nodes have, with how many do."""
    nodes = signatures.where("n_shingles > 0").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("matches").alias("matches"),
        F.first("prefix").alias("prefix"))
    rows = nodes.select("node", "size", "matches", F.posexplode("prefix").alias("place", "shingle"))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    return rows.join(counts, "shingle")


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes whose prefixes share as many shingles as both ask for."""
    a = rows.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "size", "matches", "place")))
    b = rows.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "size", "matches", "place")))
    overlap = F.expr(f"({percent} * (size_a + size_b) + {99 + percent}) div {100 + percent}")
    wanted = F.least("matches_a", "matches_b")
    return (a.join(b, "shingle")
            .where((F.col("size_a") < F.col("size_b"))
                   | ((F.col("size_a") == F.col("size_b")) & (F.col("node_a") < F.col("node_b"))))
            .where(F.col("size_a") * 100 >= F.col("size_b") * percent)
            .where((F.col("place_a") < F.col("size_a") - overlap + wanted)
                   & (F.col("place_b") < F.col("size_b") - overlap + wanted))
            .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("shared"), F.first(wanted).alias("wanted"))
            .where("shared >= wanted").select("a", "b"))


def _family_blocks(rows: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Nodes of each family, dealt to one comparison for every two of its blocks that may hold links.

    A block holds nodes of about one size.  Linked sets differ in size by a
    factor of ``100 / percent`` at most, so a block only meets those of its own
    class of sizes and of the next ones.
    """
    # Slightly wider than that factor, so that rounding cannot part linked sets by two classes.
    step = math.log(100 / percent) + 1e-6
    sizes = rows.select("node", F.floor(F.log("size") / step).alias("kind")).distinct()
    rows = rows.select("shingle", "node")
    hubs = rows.groupBy("shingle").agg(F.min("node").alias("b"))
    families = connected_components(rows.join(hubs, "shingle").select(F.col("node").alias("a"), "b"), scratch)
    families = scratch.save(families.union(families.select(F.col("component"), "component")).distinct()
                            .join(sizes, "node"))
    counts = families.groupBy("component", "kind").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("blocks"))
    others = counts.select("component", F.col("kind").alias("near"),
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    own = F.struct("kind", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    other = F.struct(F.col("near").alias("kind"), F.col("other").alias("block"))
    return (families.join(counts, ["component", "kind"])
            .withColumn("near", F.explode(F.sequence(F.col("kind") - 1, F.col("kind") + 1)))
            .join(others, ["component", "near"])
            .select("node", "component", F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))


def _sets(texts: DataFrame, signatures: DataFrame, needed: DataFrame, size: int,
          scratch: Scratch) -> DataFrame:
    """Whole shingle sets of the needed nodes, each read from one of its documents."""
    first = (signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id")).join(needed.distinct(), "node", "left_semi"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size).tobytes() for t in batch.column(0)]
            yield pa.record_batch([pa.array([xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in sets], pa.int64()),
                                   pa.array(sets, pa.binary())], ["node", "shingles"])

    wanted = scratch.save(first.select(F.col("doc_id").alias("_id")).distinct())
    return (with_ids(texts, "doc_id", wanted).select("text")
            .mapInArrow(build, "node long, shingles binary").dropDuplicates(["node"]))


def _linked(both: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int):
    return 100 * both >= percent * (a + b - both)


def _one_partner(pairs: DataFrame) -> DataFrame:
    """One candidate partner per node: in a group of copies these pairs suffice to connect it."""
    return pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")


def _apart(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose nodes are not in one component yet."""
    for side in ("a", "b"):
        known = members.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
        pairs = pairs.join(known, side, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
                keep.append(bool(_linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def _family_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        return _batch(*spanning_links(nodes, sets, percent), table=True)

    return (blocks.join(sets, "node").select("component", "i", "j", "node", "shingles")
            .groupBy("component", "i", "j").applyInArrow(compare, "a long, b long"))


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the nodes which all links among ``sets`` connect."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[uses[column[order]] > 1]
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 24) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        both += present @ present.T
    linked = _linked(both.astype(np.int64), sizes[:, None], sizes[None, :], percent)
    left, a, b = np.ones(len(sets), bool), [], []
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for x in reached:
            new = np.flatnonzero(linked[x] & left)
            left[new] = False
            reached.extend(new.tolist())
            a.extend([nodes[x]] * len(new))
            b.extend(nodes[new])
    return np.array(a, np.int64), np.array(b, np.int64)


def _batch(a=None, b=None, table=False, **columns):
    columns = columns or {"a": a, "b": b}
    make = pa.Table.from_arrays if table else pa.RecordBatch.from_arrays
    return make([pa.array(v, pa.int64()) for v in columns.values()], list(columns))
