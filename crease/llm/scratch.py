"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import work_dir


#: Most rows of a few numbers each that are sent to every task.
BROADCAST_ROWS = 1_000_000
#: Cells of the bitmap that stands for a larger set of ids, and those in one of Spark's bitmaps.
BITMAP_CELLS = 1 << 27
BITMAP_PART = 1 << 15


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a saved table of narrow rows for broadcasting when it is small enough; else leave it to shuffling."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of a wide table whose id is in the saved table ``ids(_id)``."""
    if ids.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(ids), _same(id_col), "left_semi")
    return rows.where(_may_be_in(ids, id_col)).join(ids, _same(id_col), "left_semi")


def without_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The other rows, those without an id included."""
    if ids.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(ids), _same(id_col), "left_anti")
    listed = _may_be_in(ids, id_col)
    return rows.where(~listed).unionByName(rows.where(listed).join(ids, _same(id_col), "left_anti"))


def _same(id_col: str) -> Column:
    return F.col(id_col).cast("long") == F.col("_id")


def _may_be_in(ids: DataFrame, id_col: str) -> Column:
    """False only for ids that are not in ``ids``, so that few other rows have to be shuffled."""
    def cell(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITMAP_CELLS))

    parts = ids.groupBy(F.bitmap_bucket_number(cell("_id") + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell("_id") + 1)).alias("bits")).toArrow()
    bitmap = np.zeros((BITMAP_CELLS // BITMAP_PART, BITMAP_PART // 8), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        bitmap[part - 1] = np.frombuffer(bits.as_py(), np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def is_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for cells in batches:
            at = cells.to_numpy()
            yield pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return is_set(cell(id_col))


class Scratch:
    """Writes intermediate tables of one run below the shared checkpoint folder.

    A saved table cuts the lineage: it is computed once, several later steps
    read it, and a lost executor costs only the tasks it was running.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self.steps = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.steps += 1
        path = f"{self.root}/{self.steps:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
