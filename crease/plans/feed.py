"""Feed jobs: validate and land raw polls, clean landed days, and report on
the feed's health.

The landing folder holds, per Asia/Kolkata day, the raw JSON of that day's
last accepted poll as a text file (``raw/batch_date=...``), the polls they came
from (``index/``) and the rejected polls with their reason (``quarantine/``).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators import flatten
from crease.operators.flatten import require_data
from crease.operators.ordered import consecutive_pairs, prior_max, rank_in_group
from crease.operators.polls import classify_polls, landed_winners
from crease.operators.versions import VersionedTable
from crease.schemas import (LANDED_COLUMNS, LANDED_INDEX_COLUMNS, LANDED_POLL_SCHEMA, MATCH_BATCH_SCHEMA, MATCH_COLUMNS,
                            QUARANTINE_SCHEMA, SCORE_BATCH_SCHEMA)
from crease.session import cut_lineage, work_dir
from crease.sources.feed import read_feed
from crease.sources.tables import by_day, literal_table, read_if_there, scan_table, write_batch

GAP_MINUTES = 60


def land(polls: DataFrame, landing: str) -> None:
    """Validate polls and land each day's last accepted body.

    Runs over parts of a feed, in any order and repeated or not, land the same
    as one run over all of it: a landed body gives way only to a later poll of
    its day, and rejected polls are added to the quarantine once.  Polls are
    parsed once, and only the bodies that land (one per day) are moved.  Text
    files of days that get no later body stay untouched.  The index is written
    last, so a run that stopped before is made good by repeating it.
    """
    spark = polls.sparkSession
    verdicts = classify_polls(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = verdicts.where(~F.col("accepted")).select(
            "poll_id", "polled_at", "reason", "batch_date")
        known = read_quarantine(spark, landing).select("poll_id")
        (rejected.join(known, "poll_id", "left_anti").hint("rebalance", "batch_date")
         .write.mode("append").partitionBy("batch_date").parquet(f"{landing}/quarantine"))
        index = VersionedTable(spark, f"{landing}/index")
        before = _landed_index(spark, index).select("*", F.lit(False).alias("new"))
        after = landed_winners(verdicts).select(*LANDED_INDEX_COLUMNS, F.lit(True).alias("new")).unionByName(before)
        # Of one poll landed twice, the earlier landing counts.
        best = F.max_by(F.struct("poll_id", "polled_at", "new"), F.struct("polled_at", "poll_id", ~F.col("new")))
        winners = cut_lineage(after.groupBy("batch_date").agg(best.alias("w")).select("batch_date", "w.*"))
        changed = winners.where("new").select("poll_id", "batch_date")
        bodies = polls.select("poll_id", "body").join(F.broadcast(changed), "poll_id").select("batch_date", "body")
        (by_day(bodies).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_date").text(f"{landing}/raw"))
        index.commit(winners.select(*LANDED_INDEX_COLUMNS))
    finally:
        verdicts.unpersist()


def _landed_index(spark: SparkSession, index: VersionedTable) -> DataFrame:
    """Which poll each landed body came from, one row per day."""
    rows = index.read() if index.latest() is not None else literal_table(spark, [], LANDED_POLL_SCHEMA)
    return rows.select(*LANDED_INDEX_COLUMNS)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Landed polls with their body as sent: (batch_date, poll_id, polled_at, body)."""
    index = VersionedTable(spark, f"{landing}/index")
    if index.latest() is None:
        return literal_table(spark, [], LANDED_POLL_SCHEMA)
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("batch_date", T.DateType())])
    files = spark.read.schema(schema).text(f"{landing}/raw", wholetext=True)
    # The text writer ends every file with a newline.
    bodies = files.select("batch_date", F.expr("left(value, length(value) - 1)").alias("body"))
    return bodies.join(F.broadcast(_landed_index(spark, index)), "batch_date").select(*LANDED_COLUMNS)


def read_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Rejected polls with their reason."""
    return read_if_there(spark, f"{landing}/quarantine", QUARANTINE_SCHEMA).select("poll_id", "polled_at", "reason")


def clean(spark: SparkSession, landing: str, clean_root: str, days: list | None = None) -> list[dt.date]:
    """Flatten the landed days (or only ``days``) into the clean layer
    (Snappy Parquet by day).

    Every day whose landed body has a ``data`` array is replaced, also when no
    rows result; a day without one keeps its earlier output.  The landed
    documents (one per day) are parsed once for both outputs.  Returns the
    days that were replaced.
    """
    landed = require_data(read_feed(spark, f"{landing}/raw"))
    if days is not None:
        landed = landed.where(F.col("batch_date").isin(days))
    payloads = landed.select("batch_date", "data").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replaced = [r[0] for r in payloads.select("batch_date").distinct().collect()]
        write_batch(flatten.clean_matches(payloads, ["batch_date"]), f"{clean_root}/matches", replaced)
        write_batch(flatten.clean_scores(payloads, ["batch_date"], ["batch_date", "match_id"]),
                    f"{clean_root}/scores", replaced)
        return replaced
    finally:
        payloads.unpersist()


def _landing(spark: SparkSession, root: str) -> str:
    landing = work_dir(spark, "landing")
    land(scan_table(spark, root, "feed_polls"), landing)
    return landing


def land_polls(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed's polls and return the landed body per day."""
    return read_landed(spark, _landing(spark, root))


def rejected_polls(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed's polls and return the quarantine."""
    return read_quarantine(spark, _landing(spark, root))


def _cleaned(spark: SparkSession, root: str) -> str:
    landing = _landing(spark, root)
    clean_root = work_dir(spark, "clean")
    clean(spark, landing, clean_root)
    return clean_root


def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    """Land and clean the feed; return the clean match layer."""
    out = _cleaned(spark, root)
    return spark.read.schema(MATCH_BATCH_SCHEMA).parquet(f"{out}/matches").select(
        *MATCH_COLUMNS, "batch_date")


def clean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Land and clean the feed; return the clean innings layer."""
    out = _cleaned(spark, root)
    return spark.read.schema(SCORE_BATCH_SCHEMA).parquet(f"{out}/scores").select(
        "batch_date", "match_id", "innings_order", "team_name", "runs", "wickets", "overs")


def feed_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per day: polls, accepted, rejected, distinct bodies, late arrivals and the
    number of matches in the landed body.

    Bodies are compared by SHA-256 digest, and only the landed one of each day
    is looked up again; late arrivals come from a parallel prefix maximum of
    polled_at in poll_id order.
    """
    polls = scan_table(spark, root, "feed_polls")
    v = cut_lineage(classify_polls(polls, keep_body=True).withColumn("body", F.sha2("body", 256)))
    per_day = v.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count_distinct("body").alias("distinct_bodies"))
    landed = polls.select("poll_id", "body").join(F.broadcast(landed_winners(v)), "poll_id").select(
        "batch_date", F.json_array_length(F.get_json_object("body", "$.data")).alias("landed_matches"))
    late = (prior_max(v.select("poll_id", "polled_at", "batch_date"),
                      "poll_id", "polled_at", "_prior")
            .groupBy("batch_date")
            .agg(F.count(F.when(F.col("polled_at") < F.col("_prior"), 1)).alias("late_polls")))
    return (per_day.join(late, "batch_date", "left").join(landed, "batch_date", "left")
            .select("batch_date", "polls", "accepted", "rejected", "distinct_bodies",
                    F.coalesce("late_polls", F.lit(0)).alias("late_polls"),
                    "landed_matches"))


def poll_gaps(spark: SparkSession, root: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Gaps longer than ``gap_minutes`` between consecutive accepted polls."""
    accepted = cut_lineage(classify_polls(scan_table(spark, root, "feed_polls"))
                           .where("accepted").select("poll_id", "polled_at"))
    pairs = consecutive_pairs(accepted, ["polled_at", "poll_id"], ["polled_at"])
    start, end = F.col("prev_polled_at"), F.col("polled_at")
    limit = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    return (pairs.where(end > start + limit)
            .select(start.alias("gap_start"), end.alias("gap_end"),
                    F.timestamp_diff("MINUTE", start, end).cast("long").alias("gap_minutes")))


def duplicate_poll_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose body repeats a body of an earlier poll_id verbatim.

    Bodies are compared by SHA-256 digest, and groups are ranked in poll_id
    ranges so one body repeated by a third of all polls still spreads out.
    """
    digests = cut_lineage(scan_table(spark, root, "feed_polls").where(F.col("body").isNotNull())
                          .select("poll_id", "polled_at", F.sha2("body", 256).alias("_digest")))
    ranked = rank_in_group(digests, "_digest", "poll_id")
    return (ranked.where(F.col("_before") > 0)
            .select("poll_id", "polled_at", F.col("_first").alias("first_poll_id"),
                    F.col("_before").cast("long").alias("copies_before")))
