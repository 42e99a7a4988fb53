"""Audits of the clean layer, the warehouse and the feed: what did not fit, what
never arrived, what was renumbered, and how late the feed is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators import flatten
from crease.plans import models
from crease.plans.warehouse import DEFAULT_AS_OF
from crease.schemas import (MATCH_COLUMNS, MATCH_KEY, MATCH_LENGTH_LIMITS, MATCH_SCHEMA, SCORE_COLUMNS,
                            SCORE_KEY, SCORE_LENGTH_LIMITS, SCORE_SCHEMA)
from crease.session import work_dir
from crease.sources.tables import conform, create_table, scan_table, within_limits
from crease.streaming.polls import accepted_polls

BUFFERS = {
    "matches": ("match_batches", MATCH_SCHEMA, MATCH_LENGTH_LIMITS),
    "innings": ("score_batches", SCORE_SCHEMA, SCORE_LENGTH_LIMITS),
}


def load_clean_layer(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the clean layer into typed, length-limited buffers and report what did not fit.

    Rows with a text longer than its column go to a quarantine table as a
    whole; nothing is cut.  Loading again into the same ``work`` folder replaces
    both.  One row per table, day, match and column that was
    too long, with the number of rows and the greatest length.
    """
    run = work or work_dir(spark, "load_clean_layer")
    reports = []
    for name, (source, schema, limits) in BUFFERS.items():
        batches = scan_table(spark, root, source)
        rows = conform(batches, T.StructType([*schema.fields, T.StructField("batch_date", T.DateType())]))
        fits = within_limits(limits)
        with create_table(spark, schema, limits, f"{run}/{name}") as buffer:
            rows.where(fits).select(*schema.names).write.insertInto(buffer, overwrite=True)
        rows.where(~fits).write.mode("overwrite").parquet(f"{run}/{name}_quarantine")
        long = F.filter(F.array(*(F.struct(F.lit(c).alias("column_name"), F.length(c).alias("size"),
                                           F.lit(n).alias("limit")) for c, n in limits.items())),
                        lambda x: x["size"] > x["limit"])
        quarantine = spark.read.schema(rows.schema).parquet(f"{run}/{name}_quarantine")
        reports.append(quarantine.select("batch_date", "match_id", F.explode(long).alias("long"))
                       .groupBy(F.lit(name).alias("table_name"), "batch_date", "match_id", "long.column_name")
                       .agg(F.count(F.lit(1)).alias("rejected_rows"), F.max("long.size").alias("longest")))
    return reduce(DataFrame.unionByName, reports)


def innings_order_drift(spark: SparkSession, root: str) -> DataFrame:
    """Innings renumbered since the match's previous day because new ones sorted before them.

    An innings is known by its label and, among equal labels of a match and
    day, by its rank.
    """
    rank = Window.partitionBy("match_id", "batch_date", "team_name").orderBy("innings_order")
    rows = (scan_table(spark, root, "score_batches").select("match_id", "batch_date", "team_name", "innings_order")
            .withColumn("occurrence", F.row_number().over(rank)))
    days = rows.select("match_id", "batch_date").distinct().withColumn(
        "previous_date", F.lag("batch_date").over(Window.partitionBy("match_id").orderBy("batch_date")))
    today = rows.join(days.where("previous_date IS NOT NULL"), ["match_id", "batch_date"]).alias("t")
    before = rows.withColumnRenamed("innings_order", "previous_order").alias("p")
    same = ((F.col("t.match_id") == F.col("p.match_id")) & (F.col("t.previous_date") == F.col("p.batch_date"))
            & F.col("t.team_name").eqNullSafe(F.col("p.team_name")) & (F.col("t.occurrence") == F.col("p.occurrence")))
    earlier = (Window.partitionBy("match_id", "batch_date").orderBy("innings_order")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (today.join(before, same, "left")
            .select("t.batch_date", "t.match_id", "innings_order", "t.team_name", "previous_date", "previous_order")
            .withColumn("new_before", F.count(F.when(F.col("previous_order").isNull(), 1)).over(earlier))
            .where("innings_order <> previous_order AND new_before > 0"))


def _unmerged(batches: DataFrame, table: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Keys whose rows of their last day are not in ``table``: (keys, finding, last_day).

    Clean and stored rows are grouped by all columns and then by key, so equal
    rows meet without a join.
    """
    clean = batches.dropna(subset=keys).groupBy(*columns).agg(F.max("batch_date").alias("day"))
    both = (clean.withColumn("stored", F.lit(False))
            .unionByName(table.select(*columns).distinct().withColumn("day", F.lit(None).cast("date"))
                         .withColumn("stored", F.lit(True)))
            .groupBy(*columns).agg(F.max("day").alias("day"), F.max("stored").alias("stored")))
    last = F.max("day")
    return (both.groupBy(*keys).agg(last.alias("last_day"), F.max("stored").alias("there"),
                                    F.max(F.when(F.col("stored"), F.col("day"))).alias("stored_day"))
            .where("last_day IS NOT NULL AND coalesce(stored_day <> last_day, true)")
            .select(*keys, F.when(F.col("there"), "outdated").otherwise("missing").alias("finding"), "last_day"))


def reconcile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Matches and innings whose last clean version never reached the warehouse."""
    matches = _unmerged(scan_table(spark, root, "match_batches"), scan_table(spark, root, "base_matches"),
                        MATCH_COLUMNS, MATCH_KEY)
    innings = _unmerged(scan_table(spark, root, "score_batches"), scan_table(spark, root, "base_scores"),
                        SCORE_COLUMNS, SCORE_KEY)
    return (matches.select(F.lit("matches").alias("table_name"), "match_id", "fetch_date",
                           F.lit(None).cast("int").alias("innings_order"), "finding", "last_day")
            .unionByName(innings.select(F.lit("innings").alias("table_name"), "match_id",
                                        F.lit(None).cast("date").alias("fetch_date"), "innings_order",
                                        "finding", "last_day")))


def start_to_first_live_poll(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from scheduled start to the first poll that lists a match as started, per format."""
    keys = ["poll_id", "polled_at"]
    payloads = flatten.parse_payloads(accepted_polls(scan_table(spark, root, "feed_polls")), keys)
    live = flatten.explode_matches(payloads, keys).where("m.matchStarted")
    rows = flatten.project_matches(live, [*keys, "_elem"])
    first = rows.groupBy("match_id").agg(F.min_by(
        F.struct("matchtype", "datetimegmt", "polled_at"), F.struct("polled_at", "poll_id", "_elem")).alias("x"))
    delay = F.timestamp_diff("MICROSECOND", F.col("datetimegmt"), F.col("polled_at")) / 60e6
    return (first.select("x.*").withColumn("delay", delay).groupBy("matchtype").agg(
        F.count("delay").alias("matches"), F.count_if(F.col("delay").isNull()).alias("undated"),
        F.avg("delay").alias("avg_minutes"), F.median("delay").alias("median_minutes"),
        F.max("delay").alias("max_minutes")))


def venue_form(spark: SparkSession, root: str, matches: int = 5, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean first- and second-innings runs over a venue's last ``matches`` matches, at every match."""
    facts = models.match_facts(scan_table(spark, root, "base_matches"), as_of)
    rows = models.innings_rows(facts, scan_table(spark, root, "base_scores")).where(
        "match_date IS NOT NULL AND score IS NOT NULL AND innings_order IN (1, 2)")
    key = ["match_id", "venue_name", "city", "match_date", "match_time"]
    sums = [agg(F.when(F.col("innings_order") == i, F.col("score_runs"))).alias(f"{name}_{i}")
            for i in (1, 2) for name, agg in (("runs", F.sum), ("innings", F.count))]
    lately = (Window.partitionBy("venue_name", "city").orderBy("match_date", "match_time", "match_id")
              .rowsBetween(1 - matches, 0))
    mean = [F.round(F.try_divide(F.sum(f"runs_{i}").over(lately), F.sum(f"innings_{i}").over(lately))).cast("long")
            .alias(f"avg_innings_{i}_score") for i in (1, 2)]
    return rows.groupBy(*key).agg(*sums).select(*key, F.count(F.lit(1)).over(lately).alias("matches_in_window"), *mean)
