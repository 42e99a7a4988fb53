"""A reproducible shuffle of table rows into shards.

A Feistel network permutes the global row numbers, so the place of every row
follows from its number, the number of rows and a seed: no random sort is
needed, and any shard and slot can be computed without the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.scratch import Scratch
from crease.llm.shingles import mix

ROUNDS = 4
#: Mean number of rows that one task numbers at a time.
BUCKET_ROWS = 1_000


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Image of each number below ``total`` under a seeded permutation of 0 .. total - 1.

    The network works on the smallest even number of bits that holds
    ``total``; a value that leaves the range walks on along its cycle until
    it is back, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, -(-int(max(total - 1, 1)).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64((seed * 1_000_003) % (1 << 64)))
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= np.uint64(total)]
    return out.astype(np.int64)


def number_rows(df: DataFrame, key: str, order: list[Column | str]) -> tuple[DataFrame, int]:
    """Add ``row_number``, gapless from 0, and return it with the number of rows.

    Rows fall into hash buckets of ``key``.  Every bucket is numbered by itself
    and starts where the buckets before it end, so no task sees all rows.  The
    numbers depend on the rows alone, not on how they are partitioned.
    """
    scratch = Scratch(df.sparkSession, "number_rows")
    total = df.select(key).count()
    buckets = max(1, -(-total // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    counts = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    own = Window.partitionBy("_bucket").orderBy(*order)
    numbered = df.withColumn("_bucket", bucket).withColumn("_place", F.row_number().over(own))
    return (numbered.join(starts, "_bucket")
            .withColumn("row_number", F.col("_start") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_start")), total


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id",
                  order: list[Column | str] | None = None, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  The result is the same on every
    run over the same rows: they are numbered by ``key`` and then ``order``.
    Rows that are equal in both may swap places with each other.  Null keys
    are numbered like any other.  All columns are kept, except that columns
    named ``shard``, ``slot`` or ``row_number`` are replaced.  An empty table
    stays empty.
    """
    df = df.drop("shard", "slot", "row_number")
    numbered, total = number_rows(df, key, [key, *(order or [])])

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.select(*df.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                         F.expr(f"_place div {int(shards)}").alias("slot"))
