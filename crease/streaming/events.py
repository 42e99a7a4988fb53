"""Alerts from the live feed: match started, new innings, wickets fallen, match ended.

Each of these is a number that a match raises for the first time: 1 when it has
started or ended, its innings, its wickets.  An event is a listing that beats
every earlier listing of its match.  The greatest numbers so far are those of
the match's events, so the table of events is also the stream's memory, and it
is only ever appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crease.functions.scoring import json_int
from crease.operators import flatten
from crease.sources.tables import read_if_there
from crease.streaming.polls import accepted_polls, run_stream

EVENT_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("reached", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def match_listings(polls: DataFrame) -> DataFrame:
    """The first listing of every match in every accepted poll, with its numbers."""
    keys = ["poll_id", "polled_at"]
    payloads = flatten.parse_payloads(accepted_polls(polls), keys)
    m, score = F.col("m"), F.coalesce("m.score", F.array())
    wickets = F.aggregate(score, F.lit(0).cast("long"), lambda total, s: total + F.coalesce(json_int(s["w"]), F.lit(0)))
    return flatten.first_listings(payloads, keys).select(
        *keys, m["id"].alias("match_id"), m["status"].alias("status"),
        F.coalesce(m["matchStarted"], F.lit(False)).cast("long").alias("started"),
        F.coalesce(m["matchEnded"], F.lit(False)).cast("long").alias("ended"),
        F.size(score).cast("long").alias("innings"), wickets.alias("wickets"))


def match_events(polls: DataFrame, before: DataFrame) -> DataFrame:
    """Events of ``polls``, given all events of earlier polls (``match_id, event, reached``).

    Only the first poll that shows a number matters, so Spark keeps one row per
    match and number before the shuffle, however often a match is listed.
    """
    numbers = F.array(*[F.struct(F.lit(e).alias("event"), F.col(e).alias("reached"))
                        for e in ("started", "ended", "innings", "wickets")])
    shown = match_listings(polls).select("match_id", F.struct("poll_id", "polled_at", "status").alias("listing"),
                                         F.inline(F.filter(numbers, lambda n: n["reached"] > 0)))
    first = shown.groupBy("match_id", "event", "reached").agg(F.min("listing").alias("listing"))
    best = before.groupBy("match_id", "event").agg(F.max("reached").alias("best"))
    earlier = (Window.partitionBy("match_id", "event").orderBy("listing.poll_id", F.col("reached").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    return (first.join(best, ["match_id", "event"], "left")
            .withColumn("best", F.greatest(F.coalesce("best", F.lit(0)), F.max("reached").over(earlier)))
            .where("reached > best").select("match_id", "listing.poll_id", "event", "listing.polled_at", "reached", "listing.status"))


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The events written so far; none when there is no table yet."""
    return read_if_there(spark, table, EVENT_SCHEMA)


def stream_events(polls: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the events of arriving polls to ``table``.

    Every micro-batch writes a folder of its own and looks only at the folders
    of earlier ones, so a batch that is repeated after a stop writes the same
    events again in the same place.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        before = read_events(batch.sparkSession, table).where(F.col("batch_id") < batch_id)
        match_events(batch, before).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return run_stream(polls.writeStream.foreachBatch(apply), checkpoint, available_now)
