"""Order-dependent scans (prefix maxima, neighbours, ranks within groups) that
run in parallel.

A single global window would move every row into one task.  Instead rows are
cut into ranges of the order key at approximate quantiles; each range is
scanned by its own task, and a small per-range summary (one row per range)
carries what earlier ranges contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_range_bucket(df: DataFrame, key: str, buckets: int | None = None,
                      name: str = "_bucket") -> DataFrame:
    """Add the index of the quantile range that ``key`` falls in.

    There are as many ranges as the session has shuffle partitions unless
    ``buckets`` says otherwise.  Equal keys always share a range, so ranges
    never split ties.  The bounds come from one approximate-percentile pass
    (a scalar subquery).
    """
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.percentile_approx(key, probs, 10000)).scalar()
    with_bounds = df.withColumn("_bounds", bounds)
    return with_bounds.withColumn(
        name, F.size(F.filter("_bounds", lambda b: b < F.col(key)))).drop("_bounds")


def prior_max(df: DataFrame, order_col: str, value_col: str, out: str,
              buckets: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows with a smaller ``order_col``
    (NULL for the first row).  ``order_col`` must be unique."""
    x = with_range_bucket(df, order_col, buckets)
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    x = x.withColumn("_run", F.max(value_col).over(within))
    per_bucket = x.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_before"))
    return (x.join(carried, "_bucket", "left")
            .withColumn(out, F.greatest("_run", "_before"))
            .drop("_bucket", "_run", "_before"))


def consecutive_pairs(df: DataFrame, order_cols: list[str], keep: list[str],
                      buckets: int | None = None) -> DataFrame:
    """Every pair of neighbouring rows in ``order_cols`` order, as ``prev_<c>``
    and ``c`` for each column in ``keep``.  Ranges are cut on the first order
    column; pairs that straddle two ranges come from the per-range first and
    last rows."""
    cols = list(dict.fromkeys(order_cols + keep))
    x = with_range_bucket(df.select(*cols), order_cols[0], buckets)
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    inner = (x.select(*[F.lag(c).over(w).alias(f"prev_{c}") for c in keep], *keep,
                      F.row_number().over(w).alias("_rn"))
             .where(F.col("_rn") > 1).drop("_rn"))
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(f"k_{c}") for c in keep])
    ends = x.groupBy("_bucket").agg(F.min(packed).alias("lo"), F.max(packed).alias("hi"))
    across = (ends.select(F.lag("hi").over(Window.orderBy("_bucket")).alias("p"), "lo")
              .where(F.col("p").isNotNull())
              .select(*[F.col(f"p.k_{c}").alias(f"prev_{c}") for c in keep],
                      *[F.col(f"lo.k_{c}").alias(c) for c in keep]))
    return inner.unionByName(across)


def rank_in_group(df: DataFrame, group_col: str, order_col: str,
                  buckets: int | None = None) -> DataFrame:
    """Add ``_before`` (rows of the same group with a smaller ``order_col``) and
    ``_first`` (the group's least ``order_col``).

    Groups are split by ranges of ``order_col``, so a group holding a third of
    all rows is still ranked by many tasks."""
    x = with_range_bucket(df, order_col, buckets)
    w = Window.partitionBy(group_col, "_bucket").orderBy(order_col)
    x = x.withColumn("_rn", F.row_number().over(w))
    per = x.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min(order_col).alias("_min"))
    earlier = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    per = per.select(group_col, "_bucket",
                     F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior"),
                     F.min("_min").over(Window.partitionBy(group_col)).alias("_first"))
    return (x.join(per, [group_col, "_bucket"], "inner")
            .withColumn("_before", F.col("_prior") + F.col("_rn") - 1)
            .drop("_bucket", "_rn", "_prior"))


def running_sums(df: DataFrame, order_col: str, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Replace each of ``cols`` by its sum over this and all rows with a smaller
    ``order_col``, which must be unique."""
    x = with_range_bucket(df, order_col, buckets)
    totals = x.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in cols])
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return x.join(carried, "_bucket").select(*[
        (F.sum(c).over(within) + F.col(f"_before_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])
