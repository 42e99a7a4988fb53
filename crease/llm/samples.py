"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    size: int, seed: int) -> tuple[list[str | None], np.ndarray]:
    """Whole texts and 0/1 labels of up to ``size`` documents, the same on every run.

    The labelled ids with the smallest hashes are taken, so the sample is even
    over the table and at most ``size`` ids are sent to the tasks.  Null ids
    and labels are left out.  Of an id with several labels any one may count,
    so give each id one label where runs must agree.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .where("_id IS NOT NULL AND _label IS NOT NULL").dropDuplicates(["_id"])
              .orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(size))
    rows = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .join(F.broadcast(chosen), "_id").orderBy("_id", "_text").toArrow())
    return rows["_text"].to_pylist(), rows["_label"].to_numpy().astype(float)
