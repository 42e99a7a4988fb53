"""A manifest that proves which rows a dataset holds.

Every row is a leaf of a hash tree.  One digest, the root, stands for the whole
dataset, and a short proof per row leads from the row to the root.  Rows are
grouped, so each group has a root of its own (``subroot``) as well.

Nodes are processed in the order of their labels, level by level: digests
travel forward to the parents, then proofs travel back to the leaves.  A task
handles a block of a few hundred neighbouring leaves with a priority queue.
What blocks tell each other goes through Spark's sorted shuffle, so neither a
large group nor the whole tree has to fit anywhere.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.scratch import Scratch, broadcast_if_small

#: Children of a node.
ARITY = 8
#: Levels and leaves of the part of a tree that a task handles at a time.
BLOCK_LEVELS = 3
BLOCK_LEAVES = ARITY ** BLOCK_LEVELS

PROOF_TYPE = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_ADDED = T.StructType([T.StructField("proof", PROOF_TYPE), T.StructField("subroot", T.StringType()),
                       T.StructField("root", T.StringType())])

Run = tuple[int, int, list[str]]


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hex over all values; lengths are part of it, and a null differs from any text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def prove_rows(rows: DataFrame, digest_col: str = "leaf", id_col: str = "doc_id",
               group_col: str = "lang") -> DataFrame:
    """All rows and columns with ``proof``, ``subroot`` and ``root``.

    ``digest_col`` holds each row's digest (see :func:`row_digest`).  The rows
    of a group are ordered by ``id_col``, then digest.  As long as there are
    several nodes, every eight neighbours, and what is left at the end, become
    the digest of their digests.  The last node is the group's ``subroot``; a
    lone row is its own.  The subroots, ordered by group, become the ``root``
    in the same way.  ``proof`` has, per level from the row to the root, the
    digests before and after the row's own node among its neighbours.

    Null ids and groups come first.  Rows that are equal in group, id and
    digest each keep a place.  Input columns with the names of the new ones
    are replaced.  An empty table gives no rows.  Pass only the columns that
    are wanted back: all of them are shuffled.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    rows = scratch.save(rows.drop("proof", "subroot", "root").select(F.struct("*").alias("row")))
    row = F.col("row")
    leaves = _placed(scratch, rows.select(row, row[digest_col].alias("digest")), row[group_col], [row[id_col], F.col("digest")])
    levels = _climb(scratch, leaves)
    subroots = levels[-1].select(F.struct("tree", "digest").alias("row"), "digest")
    tops = _climb(scratch, _placed(scratch, subroots, F.lit(0), [row["tree"]]))
    messages = tops[-1].select("tree", "place", F.array().cast(PROOF_TYPE).alias("proof"),
                               F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    reached = _descend(scratch, tops, messages)
    messages = reached.select(row["tree"].alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                              row["digest"].alias("subroot"), "root")
    return _descend(scratch, levels, messages).select("row.*", "proof", "subroot", "root")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and proof; it equals the dataset's root only for the proven row."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in one text, level by level, each level from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _placed(scratch: Scratch, nodes: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """``nodes`` with their ``tree`` (trees are numbered in the order of ``group``), ``place`` in it and its ``total`` leaves.

    Rows are sorted across all tasks, and one row per task and group tells
    where its rows start, so a group of any size is numbered in parallel.
    """
    keyed = nodes.withColumn("group", group)
    keys = [F.col("group"), *order]
    rows = scratch.save(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("at", 33))
    whole = Window.partitionBy("group")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(
        rows.groupBy("group", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select(F.col("group").alias("own"), F.col("task").alias("own_task"), F.min("first").over(whole).alias("tree"),
                F.sum("rows").over(whole).alias("total"),
                (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (rows.join(broadcast_if_small(starts), F.col("group").eqNullSafe(F.col("own")) & (F.col("task") == F.col("own_task")))
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "total", "digest", "row"))


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"place div {BLOCK_LEAVES}")).groupBy("tree", "block")


def _climb(scratch: Scratch, leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of blocks of these, and so on up to one node per tree."""
    levels = [leaves]
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        nodes = levels[-1].select("tree", "place", "total", "digest")
        levels.append(scratch.save(_blocks(nodes).applyInArrow(_top, "tree long, place long, total long, digest string")))
        largest = -(-largest // BLOCK_LEAVES)
    return levels


def _descend(scratch: Scratch, levels: list[DataFrame], messages: DataFrame) -> DataFrame:
    """The leaves with what ``messages`` tell the top node of each tree, and with the proof up to it added."""
    top = levels[-1].join(messages, ["tree", "place"])
    for nodes in reversed(levels[:-1]):
        messages = scratch.save(top.select("tree", F.col("place").alias("block"), *_ADDED.names))
        schema = T.StructType([f for f in nodes.schema.fields if f.name != "block"] + _ADDED.fields)
        top = _blocks(nodes).cogroup(messages.groupBy("tree", "block")).applyInArrow(_deliver, schema)
    return top


def forward(digests: list[str], total: int) -> tuple[str, list[Run]]:
    """The top digest of a block and its runs of neighbours as (level, index of the parent, digests).

    The queue holds digests addressed to parents and gives them out in the
    order of the parents' labels.  ``total`` counts the nodes of the whole
    tree on the block's lowest level: a tree with one node is complete.
    """
    levels = 0
    while levels < BLOCK_LEVELS and total > 1:
        levels, total = levels + 1, -(-total // ARITY)
    queue = [(1, place // ARITY, place % ARITY, digest) for place, digest in enumerate(digests)]
    runs = []
    while queue[0][0] <= levels:
        level, index = label = queue[0][:2]
        run = []
        while queue and queue[0][:2] == label:
            run.append(heapq.heappop(queue)[3])
        runs.append((level, index, run))
        heapq.heappush(queue, (level + 1, index // ARITY, index % ARITY, sha256("".join(run).encode()).hexdigest()))
    return queue[0][3], runs


def backward(runs: list[Run], suffix: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a block, in order, given the proof of the block's top node."""
    proofs = {0: suffix}
    while runs:
        level, below = runs[-1][0], {}
        while runs and runs[-1][0] == level:
            _, index, run = runs.pop()
            for k in range(len(run)):
                below[index * ARITY + k] = [("".join(run[:k]), "".join(run[k + 1:])), *proofs[index]]
        proofs = below
    return [proofs[place] for place in sorted(proofs)]


def _top(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    tree, place, total = (block[c][0].as_py() for c in ("tree", "place", "total"))
    digest, _ = forward(block["digest"].to_pylist(), total)
    return pa.table({"tree": pa.array([tree], pa.int64()), "place": pa.array([place // BLOCK_LEAVES], pa.int64()),
                     "total": pa.array([-(-total // BLOCK_LEAVES)], pa.int64()), "digest": pa.array([digest], pa.string())})


def _deliver(block: pa.Table, message: pa.Table) -> pa.Table:
    block = block.drop_columns(["block"]).sort_by("place")
    suffix = [(level["before"], level["after"]) for level in message["proof"][0].as_py()]
    _, runs = forward(block["digest"].to_pylist(), block["total"][0].as_py())
    proofs = backward(runs, suffix)
    steps = [level for proof in proofs for level in proof]
    ends = [0]
    for proof in proofs:
        ends.append(ends[-1] + len(proof))
    pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
    block = block.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([message[name][0].as_py()] * len(block), pa.string()))
    return block
