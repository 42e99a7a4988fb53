"""Mixing of sources to target weights by temperature.

Source ``i`` with token share ``s_i`` gets a weight proportional to
``s_i ** exponent``: exponent 1 keeps the natural shares, 0 makes all sources
equal.  The exponent is searched so that the mix reaches a wanted entropy or
stays within a repetition limit.  The weights are then realised by whole
passes over a source and one partial pass that stops at the source's token
budget.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.scratch import Scratch, broadcast_if_small

#: Exponents tried at once, and how often the interval between two is searched again.
TRIES = 64
PASSES = 3
#: Mean number of documents in one permuted block.
BLOCK_ROWS = 1_000

WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_repeats: float = 2.0,
                min_entropy: float | None = None, budget: int | None = None,
                seed: int = 0) -> DataFrame:
    """All columns of ``docs`` with ``tokens``, ``epoch`` and ``place``, one row per use.

    ``tokens`` counts the words of a text, at least 1, so empty and null texts
    take part.  Rows without a source form a source of their own.  ``budget``
    is the wanted number of tokens, 0 giving no rows; by default it is the smallest that uses
    every document once.  The exponent is the largest whose mix has
    ``min_entropy`` (a share of the greatest possible entropy), and never so
    small that a source is passed over more than ``max_repeats`` times.
    Without ``min_entropy`` the mix is as even as ``max_repeats`` allows.

    ``epoch`` counts the passes over a source from 0, each in an order of its
    own.  Sorting by ``place`` (0 to 1) gives the training order, in which the
    sources keep their weights throughout.  A source overruns its budget by
    less than one document.  Repeated rows are used like any others.
    Columns of ``docs`` named like the three new ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    docs = docs.drop("tokens", "epoch", "place")
    rows = docs.withColumn("tokens", F.greatest(F.coalesce(
        F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)), F.lit(1)).cast("long"))
    if budget == 0:
        return rows.limit(0).select(*docs.columns, "tokens", F.lit(0).alias("epoch"), F.lit(0.0).alias("place"))
    sources = source_weights(rows, source_col, scratch, max_repeats, min_entropy, budget)

    used = (rows.join(broadcast_if_small(sources), F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("_passes").cast("int") - 1)))
            .withColumn("_order", F.xxhash64(F.lit(seed), "epoch", id_col))
            .withColumn("_block", F.pmod("_order", F.col("_blocks"))))
    block = ["_source", "epoch", "_block"]
    totals = used.groupBy(*block).agg(F.sum("tokens").alias("_total"))
    earlier = Window.partitionBy("_source", "epoch").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(totals.select(
        *(F.col(c).alias(f"{c}_of") for c in block),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*block).orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in block]
    return (used.withColumn("_inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .join(starts, same[0] & same[1] & same[2])
            .withColumn("_done", F.col("epoch") + (F.col("_before") + F.col("_inside")) / F.col("_tokens"))
            .where(F.col("_done") < F.col("_passes"))
            .select(*docs.columns, "tokens", "epoch", (F.col("_done") / F.col("_passes")).alias("place")))


def source_weights(rows: DataFrame, source_col: str, scratch: Scratch, max_repeats: float,
                   min_entropy: float | None, budget: int | None) -> DataFrame:
    """Per source: tokens, weight and passes, and the number of blocks to permute."""
    sums = scratch.save(rows.groupBy(F.col(source_col).alias("_source")).agg(
        F.sum("tokens").alias("_tokens"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")))
    whole = sums.agg(F.sum("_tokens"), F.count(F.lit(1))).first()
    total, count = whole[0] or 1, whole[1]
    log_share = F.log(F.col("_tokens") / F.lit(float(total)))

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / TRIES
        exponents = F.array(*(F.lit(low + step * i) for i in range(TRIES + 1)))
        tried = (sums.withColumn("exponent", F.explode(exponents))
                 .withColumn("part", F.exp(F.col("exponent") * log_share))
                 .withColumn("per_token", F.exp((F.col("exponent") - 1) * log_share))
                 .groupBy("exponent").agg(
                     F.sum("part").alias("z"), F.sum(F.col("part") * log_share).alias("weighted"),
                     F.max("per_token").alias("most"), F.min("per_token").alias("least")))
        passes = F.col("most") / F.col("least") if budget is None else (
            F.col("most") / F.col("z") * (budget / total))
        entropy = F.log("z") - F.col("exponent") * F.col("weighted") / F.col("z")
        # Too small an exponent repeats a source too often, or is more even than asked for.
        small = passes > max_repeats + 1e-9
        if min_entropy is not None:
            small |= entropy > min_entropy * F.log(F.lit(float(max(count, 1)))) + 1e-12
        last = tried.where(small).agg(F.max("exponent")).first()[0]
        if last is None:
            high = low
            break
        low, high = min(last, 1.0), min(last + step, 1.0)
    part = F.exp(F.lit(high) * log_share)
    z = sums.agg(F.sum(part), F.min(part / F.col("_tokens"))).first()
    tokens = budget if budget is not None else (z[0] / z[1] if z[1] else 0)
    weight = part / F.lit(z[0] or 1.0)
    return scratch.save(sums.select("_source", "_tokens", "_blocks", weight.alias("_weight"),
                                    F.round(weight * F.lit(float(tokens)) / F.col("_tokens"), 9).alias("_passes")))
