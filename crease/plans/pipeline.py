"""Scheduled runs: rebuild the models, or run the whole daily batch.

A run writes its models and marts, then the staging checks; a broken rule
fails the run (``enforce=True``) only after everything is written, so the
published marts and the report can be inspected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.quality import enforce as enforce_report
from crease.operators.quality import quality_report
from crease.plans import models
from crease.plans.feed import clean, land
from crease.plans.loads import merge_day, open_store
from crease.plans.warehouse import DEFAULT_AS_OF, STAGING_NOT_NULL, STAGING_UNIQUE
from crease.session import work_dir
from crease.sources.tables import as_date, is_missing, read_staged, scan_table, table_path

DEFAULT_DAY = "2026-06-15"
# Midnight in Asia/Kolkata, seen from midnight UTC of the same date.
LOCAL_MIDNIGHT = -dt.timedelta(hours=5, minutes=30)
SUMMARY_COLUMNS = ["step", "name", "value", "passed"]


def refresh(matches: DataFrame, scores: DataFrame, out: str, as_of=DEFAULT_AS_OF,
            enforce: bool = True) -> DataFrame:
    """Rebuild staging, facts and the three marts from current table state,
    then run the staging checks.  Returns (step, name, value, passed) rows:
    the row count of each written model and the failures of each rule.

    Facts are written once and the marts read them back, so staging and its
    window run once for all three marts.
    """
    spark = matches.sparkSession
    staged = models.staged_matches(matches)
    staged.write.mode("overwrite").parquet(f"{out}/staged_matches")
    staged = spark.read.parquet(f"{out}/staged_matches")
    models.with_outcome(staged, as_of).write.mode("overwrite").parquet(f"{out}/match_facts")
    facts = spark.read.parquet(f"{out}/match_facts")
    built = {
        "innings_facts": models.innings_facts(facts, scores),
        "match_board": models.match_board(facts, scores),
        "venue_stats": models.venue_stats(facts, scores),
        "dashboard_summary": models.dashboard_summary(facts),
    }
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    report = quality_report(staged, STAGING_UNIQUE, STAGING_NOT_NULL)
    report.write.mode("overwrite").parquet(f"{out}/staging_quality_report")
    report = spark.read.parquet(f"{out}/staging_quality_report")
    names = ["staged_matches", "match_facts", *built]
    counts = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("model").alias("step"), F.lit(n).alias("name"), "value", F.lit(True).alias("passed"))
        for n in names]
    checks = report.select(F.lit("check").alias("step"),
                           F.concat_ws(":", "rule", "column_name").alias("name"),
                           F.col("failures").alias("value"), "passed")
    summary = reduce(DataFrame.unionByName, counts).unionByName(checks).select(*SUMMARY_COLUMNS)
    if enforce:
        enforce_report(report)
    return summary


def refresh_models(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   enforce: bool = False) -> DataFrame:
    """Rebuild the models and marts from the warehouse tables below ``root``."""
    return refresh(scan_table(spark, root, "base_matches"), scan_table(spark, root, "base_scores"),
                   work_dir(spark, "models"), as_of, enforce)


def _day_folder(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return read_staged(spark, folder)
    except AnalysisException as err:
        if is_missing(err):
            return None
        raise


def polls_of_days(polls: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Polls of the Asia/Kolkata days from ``first`` to ``last``, as bounds that reach the scan."""
    at = lambda day: F.lit(dt.datetime.combine(day, dt.time()) + LOCAL_MIDNIGHT).cast("timestamp_ntz")
    if first is not None:
        polls = polls.where(F.col("polled_at") >= at(first))
    if last is not None:
        polls = polls.where(F.col("polled_at") < at(last + dt.timedelta(days=1)))
    return polls


def run_batch(spark: SparkSession, root: str, day=DEFAULT_DAY, as_of=DEFAULT_AS_OF,
              enforce: bool = False, work: str | None = None) -> DataFrame:
    """One scheduled run for ``day``: validate and land the day's polls, clean the
    day, upsert the match table and then the score table, rebuild models and
    marts, and check staging.  A day that landed no data changes no table.

    The first run starts from the base tables below ``root``.  Runs that share
    a ``work`` folder continue from the tables the one before left there.
    """
    day = as_date(day)
    run = work or work_dir(spark, "run_batch")
    polls = scan_table(spark, root, "feed_polls")
    land(polls_of_days(polls, day, day), f"{run}/landing")
    clean(spark, f"{run}/landing", f"{run}/clean", days=[day])
    matches = open_store(spark, f"{run}/warehouse/matches", table_path(root, "base_matches"))
    scores = open_store(spark, f"{run}/warehouse/scores", table_path(root, "base_scores"))
    for store, table in ((matches, "matches"), (scores, "scores")):
        rows = _day_folder(spark, f"{run}/clean/{table}/batch_date={day.isoformat()}")
        if rows is not None:
            store.commit(merge_day(store.read(), rows, table), last_day=day)
    return refresh(matches.read(), scores.read(), f"{run}/models", as_of, enforce)
