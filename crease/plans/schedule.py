"""All scheduled runs of a feed, with a log of what each of them did.

One job per day would cost hundreds of merges and rebuilds.  What a day's merge
updates and inserts follows from the keys that the tables held before and from
the first day that brings each key, so the log of all days is computed in one
pass.  The tables are then brought to the last day in one merge each, which
gives the same rows as merging day by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.timefmt import local_date
from crease.operators.merge import find_conflicts, keys_present
from crease.operators.versions import VersionedTable
from crease.plans.feed import clean, land
from crease.plans.loads import open_store, replay
from crease.plans.pipeline import polls_of_days, refresh
from crease.plans.warehouse import DEFAULT_AS_OF
from crease.schemas import MATCH_BATCH_SCHEMA, MATCH_KEY, SCORE_BATCH_SCHEMA, SCORE_KEY
from crease.session import cut_lineage, work_dir
from crease.sources.tables import as_date, literal_table, read_if_there, scan_table, table_path

COUNTS = ["matches_updated", "matches_inserted", "innings_updated", "innings_inserted", "total_matches", "stored_innings"]
LOG_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType()), T.StructField("outcome", T.StringType())]
                          + [T.StructField(c, T.LongType()) for c in COUNTS])


def merge_counts(state: DataFrame, batches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Table rows that each day's merge updates and inserts, as ``<name>_updated`` and ``<name>_inserted``.

    A key that the table holds several times is updated as often.  A key that
    it lacks is inserted by its first day and updated by later ones.  Rows
    with a null in their key are inserted by each day.
    """
    rows = batches.distinct()
    held = state.where(keys_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    first = F.min("batch_date").over(Window.partitionBy(*keys)) == F.col("batch_date")
    keyed = rows.where(keys_present(keys)).join(held, keys, "left").select(
        "batch_date", F.coalesce("copies", F.when(first, 0).otherwise(1)).alias("updated"),
        F.when(F.col("copies").isNull() & first, 1).otherwise(0).alias("inserted"))
    unkeyed = rows.where(~keys_present(keys)).select("batch_date", F.lit(0).alias("updated"), F.lit(1).alias("inserted"))
    return keyed.unionByName(unkeyed).groupBy("batch_date").agg(
        *[F.sum(c).alias(f"{name}_{c}") for c in ("updated", "inserted")])


def run_log(outcomes: DataFrame, matches: DataFrame, match_rows: DataFrame, scores: DataFrame,
            score_rows: DataFrame) -> DataFrame:
    """What each day did: ``outcomes`` with the counts of its merges into the tables that the day before left.

    ``match_rows`` and ``score_rows`` hold the days that are merged.
    """
    known = matches.select("match_id").distinct()
    new = (match_rows.groupBy("match_id").agg(F.min("batch_date").alias("batch_date")).join(known, "match_id", "left_anti")
           .groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_matches")))
    log = outcomes
    for counts in (merge_counts(matches, match_rows, MATCH_KEY, "matches"),
                   merge_counts(scores, score_rows, SCORE_KEY, "innings"), new):
        log = log.join(counts, "batch_date", "left")
    log = log.fillna(0)
    so_far = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return log.select("batch_date", "outcome", *COUNTS[:4],
                      (F.sum("new_matches").over(so_far) + known.count()).alias("total_matches"),
                      (F.sum("innings_inserted").over(so_far) + scores.count()).alias("stored_innings"))


def read_log(spark: SparkSession, work: str) -> DataFrame:
    """The log of all runs in a work folder."""
    return read_if_there(spark, f"{work}/log", LOG_SCHEMA)


def _as_of_day(store: VersionedTable, day: dt.date | None) -> DataFrame:
    """The table as the run of ``day`` left it."""
    return store.read([e for e in store.entries() if e["last_day"] is None or (day and e["last_day"] <= day)][-1])


def scheduled_runs(spark: SparkSession, root: str, last_day=None, work: str | None = None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run every day of the feed up to ``last_day`` (default: all) that has no run yet, in order.

    Lands the polls, writes the clean days, updates the match table and then
    the score table, rebuilds models and marts, and runs the staging checks.
    A day with two versions of one match fails and changes no table; later
    days run in any case.  Calls that share a ``work`` folder continue from
    each other.  The log is written last: a call that was stopped is repeated
    from the tables that the log's last day left.
    """
    run = work or work_dir(spark, "scheduled_runs")
    done = read_log(spark, run).agg(F.max("batch_date")).first()[0]
    polls = polls_of_days(scan_table(spark, root, "feed_polls"), done and done + dt.timedelta(days=1),
                          None if last_day is None else as_date(last_day))
    days = [r[0] for r in polls.select(local_date("polled_at")).distinct().collect()]
    if not days:
        return read_log(spark, run)
    land(polls, f"{run}/landing")
    filled = clean(spark, f"{run}/landing", f"{run}/clean", days=days)

    def cleaned(name: str, schema: T.StructType, only: list[dt.date]) -> DataFrame:
        if not only:
            return literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(f"{run}/clean/{name}").where(F.col("batch_date").isin(only))

    conflicts = find_conflicts(cleaned("matches", MATCH_BATCH_SCHEMA, filled), MATCH_KEY, by=["batch_date"])
    failed = {r[0] for r in conflicts.select("batch_date").distinct().collect()}
    merged = [day for day in filled if day not in failed]
    outcome = {**dict.fromkeys(days, "no data"), **dict.fromkeys(failed, "failed"), **dict.fromkeys(merged, "merged")}
    outcomes = literal_table(spark, list(outcome.items()), T.StructType(LOG_SCHEMA.fields[:2]))
    match_rows, score_rows = cleaned("matches", MATCH_BATCH_SCHEMA, merged), cleaned("scores", SCORE_BATCH_SCHEMA, merged)
    matches = open_store(spark, f"{run}/warehouse/matches", table_path(root, "base_matches"))
    scores = open_store(spark, f"{run}/warehouse/scores", table_path(root, "base_scores"))
    log = cut_lineage(run_log(outcomes, _as_of_day(matches, done), match_rows, _as_of_day(scores, done), score_rows))
    if merged:
        replay(matches, match_rows, "matches")
        replay(scores, score_rows, "scores")
    refresh(matches.read(), scores.read(), f"{run}/models", as_of, enforce=False)
    log.select(*LOG_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{run}/log")
    return read_log(spark, run)
