"""Staging, fact and mart models over the warehouse tables.

Every function is DataFrame -> DataFrame.  ``as_of`` (the day staleness is
judged against) and the time zone are explicit arguments, so a model built
twice from the same tables gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease import functions as cf
from crease.operators.geo import geo_enrich
from crease.schemas import STAGING_TIE_COLUMNS

FACT_COLUMNS = [
    "match_id", "team_1", "team_2", "match_name", "matchtype", "status", "winner",
    "result_type", "win_margin", "match_date", "match_time", "venue_name", "city",
    "matchstarted", "matchended", "fetch_date",
]
STAGED_COLUMNS = [c for c in FACT_COLUMNS if c not in ("winner", "result_type", "win_margin")]
BOARD_SIDE_COLUMNS = [
    "team_1_score", "team_1_overs", "team_1_run_rate",
    "team_2_score", "team_2_overs", "team_2_run_rate", "current_overs",
]


def as_of_column(as_of) -> Column:
    """A date Column from a date, ISO text or Column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def staging_order(fetch_col: str = "fetch_date") -> list[Column]:
    """Order that puts a match's current row first: greatest fetch date with
    NULL counting as greatest, then the tie columns, each greatest first."""
    return ([F.col(fetch_col).isNull().desc(), F.col(fetch_col).desc()]
            + [F.col(c).desc_nulls_last() for c in STAGING_TIE_COLUMNS])


def latest_per_match(matches: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """One row per match: the row with the greatest fetch date (NULL greatest).

    ``row_number() = 1`` lets Spark keep only the best row per key on the map
    side before the shuffle, so a match listed on every day costs one row.
    """
    keys = partition or ["match_id"]
    w = Window.partitionBy(*keys).orderBy(*staging_order())
    return (matches.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def staged_matches(matches: DataFrame, tz: str = cf.FEED_TIME_ZONE) -> DataFrame:
    """Current row per match, with start date and time in the feed's time zone.

    ``match_date`` is replaced by the local date of ``datetimegmt`` and
    ``match_time`` is its "HH:mm" text; other columns are copied unchanged.
    """
    latest = latest_per_match(matches)
    return latest.select(
        "match_id", "team_1", "team_2", "match_name", "matchtype", "status",
        cf.local_date("datetimegmt", tz).alias("match_date"),
        cf.local_time("datetimegmt", tz).alias("match_time"),
        "venue_name", "city", "matchstarted", "matchended", "fetch_date",
    )


def with_outcome(staged: DataFrame, as_of) -> DataFrame:
    """Add winner, result_type and win_margin, in the fact column order."""
    day = as_of_column(as_of)
    return staged.select(
        "match_id", "team_1", "team_2", "match_name", "matchtype", "status",
        cf.winner("status").alias("winner"),
        cf.result_type("status", "matchended", "match_date", day).alias("result_type"),
        cf.win_margin("status").alias("win_margin"),
        "match_date", "match_time", "venue_name", "city", "matchstarted", "matchended",
        "fetch_date",
    )


def match_facts(matches: DataFrame, as_of, tz: str = cf.FEED_TIME_ZONE) -> DataFrame:
    """Staged matches with their winner, result type and win margin."""
    return with_outcome(staged_matches(matches, tz), as_of)


def scored_innings(scores: DataFrame) -> DataFrame:
    """Innings with score text, numeric runs of that text, run rate and label."""
    score = cf.score_text("runs", "wickets")
    return scores.select(
        "match_id", "innings_order", "team_name", "runs", "wickets", "overs",
        cf.innings_label("innings_order").alias("innings"),
        score.alias("score"),
        cf.score_runs(score).alias("score_runs"),
        cf.run_rate("runs", "overs").alias("run_rate"),
    )


def innings_rows(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join of facts with innings on match_id (unsorted, with innings_order)."""
    inn = scored_innings(scores)
    return facts.join(inn.drop("runs", "wickets"), "match_id", "inner")


def innings_facts(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per stored innings of a staged match, newest match first."""
    rows = innings_rows(facts, scores)
    return (rows.orderBy(F.col("match_date").desc_nulls_first(),
                         F.col("match_name").asc_nulls_last(),
                         F.col("innings_order").asc_nulls_last())
            .select("match_id", "match_name", "matchtype", "match_date", "match_time",
                    "result_type", "status", "team_name", "innings", "score", "overs",
                    "run_rate"))


def match_innings(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Facts left-joined with their scored innings (a scoreless match keeps one
    row with NULL innings).  Per-match work runs on this join's partitioning by
    match_id, so the match table and the innings each shuffle once."""
    return facts.join(scored_innings(scores).drop("runs", "wickets"), "match_id", "left")


def _first_of_match() -> Column:
    return F.row_number().over(Window.partitionBy("match_id").orderBy(
        F.col("innings_order").asc_nulls_first())) == 1


def match_board(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Scoreboard mart: every match fact plus both sides' figures.

    For each side: the greatest score text, overs and run rate (each taken
    separately) over innings whose normalised label equals that team; and the
    current overs of the highest-numbered innings 4..1 that has overs.  The
    figures are window aggregates over the match's rows of the join and one
    row per match is kept, so no fact column becomes a grouping key.
    """
    rows = match_innings(facts, scores)
    whole = Window.partitionBy("match_id")
    label = cf.normalize_key("team_name")
    side1 = label == cf.normalize_key("team_1")
    side2 = label == cf.normalize_key("team_2")
    by_order = [F.max(F.when(F.col("innings_order") == i, F.col("overs"))).over(whole)
                for i in (4, 3, 2, 1)]
    board = rows.select(
        *FACT_COLUMNS,
        F.max(F.when(side1, F.col("score"))).over(whole).alias("team_1_score"),
        F.max(F.when(side1, F.col("overs"))).over(whole).alias("team_1_overs"),
        F.max(F.when(side1, F.col("run_rate"))).over(whole).alias("team_1_run_rate"),
        F.max(F.when(side2, F.col("score"))).over(whole).alias("team_2_score"),
        F.max(F.when(side2, F.col("overs"))).over(whole).alias("team_2_overs"),
        F.max(F.when(side2, F.col("run_rate"))).over(whole).alias("team_2_run_rate"),
        F.coalesce(*by_order).alias("current_overs"),
        _first_of_match().alias("_first"))
    return board.where("_first").select(*FACT_COLUMNS, *BOARD_SIDE_COLUMNS)


def innings_with_venue(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Innings of staged matches carrying the match's raw venue and city."""
    venues = facts.select("match_id", "venue_name", "city")
    return scored_innings(scores).join(venues, "match_id", "inner")


def _record_key() -> Column:
    """Ordering of innings for a venue record, least first: most runs (NULL
    last), then fewest overs (NULL last), least team name, least score."""
    runs, overs, team = F.col("score_runs"), F.col("overs"), F.col("team_name")
    return F.when(F.col("score").isNotNull(), F.struct(
        runs.isNull().alias("r0"), (-runs).alias("r1"), overs.isNull().alias("o0"),
        overs.alias("o1"), team.isNull().alias("t0"), team.alias("t1"),
        F.col("score").alias("s")))


def venue_summary(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per raw (venue_name, city), NULLs forming their own group: matches, runs
    and counts of scored first and second innings, and the record innings.

    One pass over the facts-innings join: the match count takes the first row
    of each match (a window on the join's partitioning), and the record is a
    minimum over an ordering struct, combined on the map side like the sums.
    """
    scored = F.col("score_runs").isNotNull()
    one = (F.col("innings_order") == 1) & scored
    two = (F.col("innings_order") == 2) & scored
    marked = match_innings(facts, scores).withColumn("_first", _first_of_match())
    return marked.groupBy("venue_name", "city").agg(
        F.count(F.when(F.col("_first"), 1)).alias("matches_played"),
        F.coalesce(F.sum(F.when(one, F.col("score_runs"))), F.lit(0)).alias("_s1"),
        F.count(F.when(one, 1)).alias("_c1"),
        F.coalesce(F.sum(F.when(two, F.col("score_runs"))), F.lit(0)).alias("_s2"),
        F.count(F.when(two, 1)).alias("_c2"),
        F.min(_record_key()).alias("_rec"))


def venue_records(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Record innings per raw (venue_name, city), NULLs forming their own group,
    for groups with at least one scored innings."""
    summary = venue_summary(facts, scores).where(F.col("_rec").isNotNull())
    return summary.select("venue_name", "city", F.col("_rec.s").alias("highest_score"),
                          F.col("_rec.t1").alias("highest_scorer_team"),
                          (-F.col("_rec.r1")).alias("record_runs"),
                          F.col("_rec.o1").alias("overs"))


def rounded_mean(total: str, count: str) -> Column:
    """Mean of non-negative integer runs, rounded half away from zero; NULL if no rows."""
    exact = F.expr(f"(2 * CAST({total} AS BIGINT) + {count}) div (2 * CAST({count} AS BIGINT))")
    return F.when(F.col(count) > 0, exact)


def venue_innings_averages(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Matches played and mean first- and second-innings runs per venue and city."""
    summary = venue_summary(facts, scores)
    return summary.select("venue_name", "city", "matches_played",
                          rounded_mean("_s1", "_c1").alias("avg_innings_1_score"),
                          rounded_mean("_s2", "_c2").alias("avg_innings_2_score"))


def venue_stats(facts: DataFrame, scores: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Venue mart: matches, innings averages, record innings and map position.

    A NULL venue or city forms its own group but gets no record ('N/A').
    """
    summary = venue_summary(facts, scores)
    keyed = F.col("venue_name").isNotNull() & F.col("city").isNotNull()
    stats = summary.select(
        "venue_name", "city", "matches_played",
        rounded_mean("_s1", "_c1").alias("avg_innings_1_score"),
        rounded_mean("_s2", "_c2").alias("avg_innings_2_score"),
        F.when(keyed, F.col("_rec.s")).alias("highest_score"),
        F.when(keyed, F.col("_rec.t1")).alias("highest_scorer_team"),
    )
    return geo_enrich(fill_venue_defaults(stats), cities)


def fill_venue_defaults(stats: DataFrame) -> DataFrame:
    """Missing averages become 0; a missing record and record holder 'N/A'."""
    return stats.fillna({"avg_innings_1_score": 0, "avg_innings_2_score": 0,
                         "highest_score": "N/A", "highest_scorer_team": "N/A"})


def status_counts(facts: DataFrame) -> list[Column]:
    """Total and per-bucket counts; ties count as completed, stale rows only in total."""
    rt = F.col("result_type")
    return [
        F.count(F.lit(1)).alias("total_matches"),
        F.count(F.when(rt == cf.LIVE, 1)).alias("live_matches"),
        F.count(F.when(rt.isin(cf.COMPLETED, cf.MATCH_TIED), 1)).alias("completed_matches"),
        F.count(F.when(rt == cf.ABANDONED, 1)).alias("abandoned_matches"),
        F.count(F.when(rt == cf.NO_RESULT, 1)).alias("no_result_matches"),
    ]


def dashboard_summary(facts: DataFrame) -> DataFrame:
    """One row of match counts by result and of coverage (exact distinct raw
    city, venue and format values; NULL ignored, empty text counted)."""
    return facts.agg(
        *status_counts(facts),
        F.count_distinct("city").alias("cities_ingested"),
        F.count_distinct("venue_name").alias("venues_registered"),
        F.count_distinct("matchtype").alias("match_formats"),
    )
