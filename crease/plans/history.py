"""Dashboard counts as they stood after each day's merge, in one pass.

Replaying the clean layer day by day and rebuilding the dashboard after each
day would cost one full job per day.  Instead, the current (staged) row of
each match is tracked as a running maximum over the days on which the match
appears, each staged version contributes +1 from the day it becomes current
to -1 on the day it is replaced, and per-day counts are prefix sums of those
deltas.  Distinct coverage counts are prefix sums of 0 -> 1 and 1 -> 0
transitions of each value's running count.  Apart from one small final
window over the per-day totals, every step is partitioned by match or value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import functions as cf
from crease.schemas import MATCH_COLUMNS, STAGING_TIE_COLUMNS
from crease.sources.tables import literal_table

COUNT_MEASURES = ["total_matches", "live_matches", "completed_matches", "abandoned_matches",
                  "no_result_matches"]
DISTINCT_MEASURES = {"cities_ingested": "city", "venues_registered": "venue_name",
                     "match_formats": "matchtype"}
MEASURES = COUNT_MEASURES + list(DISTINCT_MEASURES)


def _version_struct() -> Column:
    """Ordering of a match's rows: a NULL fetch date wins; among dated rows the
    greatest fetch date, then the latest day; then the staging tie columns."""
    dated = F.col("fetch_date").isNotNull()
    return F.struct(
        F.col("fetch_date").isNull().alias("_undated"),
        F.col("fetch_date").alias("_fd"),
        F.when(dated, F.col("_day")).alias("_d"),
        *[F.col(c) for c in STAGING_TIE_COLUMNS],
        F.col("fetch_date"),
    )


def staged_versions(state: DataFrame, batches: DataFrame, start: dt.date) -> DataFrame:
    """Per match, each staged row with the day it becomes current (``_from``)
    and the day it is replaced (``_until``, NULL if never).

    ``state`` is the match table before the first day of ``batches``; its
    rows count from ``start``.
    """
    events = (state.select(*MATCH_COLUMNS, F.lit(start).alias("_day"))
              .unionByName(batches.select(*MATCH_COLUMNS, F.col("batch_date").alias("_day"))))
    w = Window.partitionBy("match_id").orderBy("_day")
    running = events.select(
        "match_id", "_day",
        F.max(_version_struct()).over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("_v"),
        F.lead("_day").over(w).alias("_next"))
    # All rows of one day share the running maximum; keep the day's last row,
    # whose next row starts the following day.
    last = running.where(F.col("_next").isNull() | (F.col("_next") != F.col("_day")))
    return last.select("match_id", F.col("_day").alias("_from"), F.col("_next").alias("_until"),
                       "_v.*")


def _delta(measure: str, day: Column, sign: int, value: Column | None = None) -> Column:
    return F.struct(F.lit(measure).alias("measure"), day.alias("day"),
                    F.lit(sign).alias("delta"),
                    (value if value is not None else F.lit(None).cast("string")).alias("value"))


def daily_dashboards(state: DataFrame, batches: DataFrame, days: list[dt.date],
                     tz: str = cf.FEED_TIME_ZONE) -> DataFrame:
    """Dashboard counts for each day in ``days`` (ascending), each judged with
    as_of = that day, after merging ``batches`` up to and including it."""
    start = days[0] - dt.timedelta(days=1)
    v = staged_versions(state, batches, start)
    md = cf.local_date("datetimegmt", tz)
    fixed = F.coalesce(cf.text_result("status"), F.when(F.col("matchended"), F.lit(cf.COMPLETED)))
    a, b = F.col("_from"), F.col("_until")
    live_end = F.when(md.isNull(), b).otherwise(
        F.when(b.isNull(), F.date_add(md, 1)).otherwise(F.least(b, F.date_add(md, 1))))
    live = fixed.isNull() & (md.isNull() | (F.date_add(md, 1) > a))
    bucket = (F.when(fixed.isin(cf.COMPLETED, cf.MATCH_TIED), F.lit("completed_matches"))
              .when(fixed == cf.ABANDONED, F.lit("abandoned_matches"))
              .when(fixed == cf.NO_RESULT, F.lit("no_result_matches")))
    entries = [
        _delta("total_matches", a, 1), F.when(b.isNotNull(), _delta("total_matches", b, -1)),
        F.when(bucket.isNotNull(), F.struct(bucket.alias("measure"), a.alias("day"),
                                            F.lit(1).alias("delta"),
                                            F.lit(None).cast("string").alias("value"))),
        F.when(bucket.isNotNull() & b.isNotNull(),
               F.struct(bucket.alias("measure"), b.alias("day"), F.lit(-1).alias("delta"),
                        F.lit(None).cast("string").alias("value"))),
        F.when(live, _delta("live_matches", a, 1)),
        F.when(live & live_end.isNotNull(), _delta("live_matches", live_end, -1)),
    ]
    for measure, column in DISTINCT_MEASURES.items():
        val = F.col(column)
        entries.append(F.when(val.isNotNull(), _delta(measure, a, 1, val)))
        entries.append(F.when(val.isNotNull() & b.isNotNull(), _delta(measure, b, -1, val)))
    deltas = v.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")) \
        .select("e.*")

    per_value = deltas.groupBy("measure", "value", "day").agg(F.sum("delta").alias("d"))
    wv = Window.partitionBy("measure", "value").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    running = per_value.withColumn("_run", F.sum("d").over(wv))
    # Counts add their deltas; a distinct value adds 1 when its running count
    # turns positive and -1 when it falls back to zero.
    change = F.when(F.col("value").isNull(), F.col("d")).otherwise(
        F.when(F.col("_run") > 0, 1).otherwise(0)
        - F.when(F.col("_run") - F.col("d") > 0, 1).otherwise(0))
    changes = running.select("day", "measure", change.alias("delta"))
    spark = state.sparkSession
    anchors = literal_table(spark, [(d,) for d in days],
                            T.StructType([T.StructField("day", T.DateType())]))
    per_day = changes.groupBy("day").pivot("measure", MEASURES).agg(F.sum("delta"))
    per_day = anchors.join(per_day, "day", "full_outer")
    cum = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("day", *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(cum).cast("long")
                                     .alias(m) for m in MEASURES])
    return (totals.join(anchors, "day", "left_semi")
            .select(F.col("day").alias("batch_date"), *MEASURES))
