"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``links(a, b)`` -> ``(node, component)``, the component named by its smallest node.

    Alternates two star steps until every node has one link, to the smallest
    node of its component: first a node's larger neighbours are linked to its
    smallest neighbour, then the node and its smaller neighbours are.  Each step groups and joins on the node, so no
    component is ever held by one task.  Nodes without a link to another node
    do not appear.
    """
    current = scratch.save(_ordered(links))
    while not _is_done(current):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))
        current = scratch.save(_ordered(small))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _is_done(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or a smaller and a larger one."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("end"))
    counts = ends.select("end.*").groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller > 1 OR (smaller = 1 AND larger = 1)").isEmpty()
