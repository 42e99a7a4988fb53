"""Jobs over the warehouse tables (``base_matches``, ``base_scores``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.  ``as_of`` is the day that
staleness is judged against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import functions as cf
from crease.operators.geo import geo_enrich
from crease.operators.quality import enforce as enforce_report
from crease.operators.quality import quality_report
from crease.plans import models
from crease.session import work_dir
from crease.sources.tables import scan_table

DEFAULT_AS_OF = "2026-09-20"
STAGING_UNIQUE = ["match_id"]
STAGING_NOT_NULL = ["match_id", "team_1", "team_2", "match_date"]


def _facts(spark: SparkSession, root: str, as_of) -> DataFrame:
    return models.match_facts(scan_table(spark, root, "base_matches"), as_of)


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "base_scores")


def staged_matches(spark: SparkSession, root: str) -> DataFrame:
    """One current row per match with its local start date and time."""
    return models.staged_matches(scan_table(spark, root, "base_matches"))


def match_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Winner, result type and win margin for every staged match."""
    return _facts(spark, root, as_of)


def innings_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per stored innings of a staged match."""
    return models.innings_facts(_facts(spark, root, as_of), _scores(spark, root))


def match_board(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scoreboard mart."""
    return models.match_board(_facts(spark, root, as_of), _scores(spark, root))


def venue_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Venue mart."""
    return models.venue_stats(_facts(spark, root, as_of), _scores(spark, root))


def dashboard_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard mart: one row of counts."""
    return models.dashboard_summary(_facts(spark, root, as_of))


def staging_quality_report(spark: SparkSession, root: str, enforce: bool = False,
                           work: str | None = None) -> DataFrame:
    """The five staging assertions with their failure counts.

    With ``enforce`` the report is written to ``work`` and then a broken rule
    raises :class:`QualityGateError`.
    """
    staged = models.staged_matches(scan_table(spark, root, "base_matches"))
    report = quality_report(staged, STAGING_UNIQUE, STAGING_NOT_NULL)
    if not enforce:
        return report
    path = f"{work or work_dir(spark, 'staging_quality_report')}/report"
    report.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    enforce_report(report)
    return report


def stale_matches(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged matches whose live status is outdated, with days behind ``as_of``."""
    day = models.as_of_column(as_of)
    facts = _facts(spark, root, as_of)
    return (facts.where(F.col("result_type") == cf.STALE)
            .select("match_id", "match_name", "status", "match_date", "matchended",
                    F.datediff(day, F.col("match_date")).alias("days_behind")))


def status_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct status text of the match table and clean layer, parsed."""
    statuses = (scan_table(spark, root, "base_matches").select("status")
                .unionAll(scan_table(spark, root, "match_batches").select("status"))
                .where(F.col("status").isNotNull())
                .groupBy("status").agg(F.count(F.lit(1)).alias("uses")))
    return statuses.select("status", cf.winner("status").alias("winner"),
                           cf.text_result("status").alias("text_result"),
                           cf.win_margin("status").alias("win_margin"), "uses")


def innings_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score text, run rate, label and numeric runs of every stored innings."""
    inn = models.scored_innings(_scores(spark, root))
    return inn.select("match_id", "innings_order", "team_name", "innings", "score",
                      "score_runs", "overs", "run_rate")


def venue_geo(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw (venue_name, city) of the match table, geo-enriched."""
    pairs = scan_table(spark, root, "base_matches").select("venue_name", "city").distinct()
    return geo_enrich(pairs)


def venue_records(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Record innings per venue and city."""
    return models.venue_records(_facts(spark, root, as_of), _scores(spark, root))


def venue_innings_averages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Matches played and mean first- and second-innings runs per venue and city."""
    return models.venue_innings_averages(_facts(spark, root, as_of), _scores(spark, root))


def wins_by_team(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Wins per exact winner text, with super-over wins and wins in tied matches."""
    facts = _facts(spark, root, as_of).where(F.col("winner").isNotNull())
    return facts.groupBy("winner").agg(
        F.count(F.lit(1)).alias("wins"),
        F.count(F.when(F.col("win_margin") == cf.SUPER_OVER_MARGIN, 1)).alias("super_over_wins"),
        F.count(F.when(F.col("result_type") == cf.MATCH_TIED, 1)).alias("tied_but_won"))


def results_by_format(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Match counts per raw format and result type."""
    return (_facts(spark, root, as_of).groupBy("matchtype", "result_type")
            .agg(F.count(F.lit(1)).alias("matches")))


def country_coverage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Venues and matches per country of the venue mart."""
    stats = venue_stats(spark, root, as_of)
    return stats.groupBy("country").agg(
        F.max("flag_code").alias("flag_code"),
        F.count(F.lit(1)).alias("venues"),
        F.sum("matches_played").alias("matches"))


def rescheduled_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches stored under two or more start dates and the start staging keeps."""
    m = scan_table(spark, root, "base_matches")
    per = m.groupBy("match_id").agg(
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
        F.count_distinct("fetch_date").alias("versions"),
        F.max(F.col("fetch_date").isNull()).alias("has_undated"))
    return (per.where(F.col("versions") >= 2)
            .select("match_id", "first_date", "last_date", "versions", "has_undated",
                    F.when(~F.col("has_undated"), F.col("last_date")).alias("kept_date")))


def orphan_innings(spark: SparkSession, root: str) -> DataFrame:
    """Stored innings whose match_id occurs in no match row."""
    matches = scan_table(spark, root, "base_matches").select("match_id")
    return _scores(spark, root).join(matches, "match_id", "left_anti")


def scoreless_matches(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged matches without any stored innings."""
    scores = _scores(spark, root).select("match_id")
    return (_facts(spark, root, as_of).join(scores, "match_id", "left_anti")
            .select("match_id", "match_name", "status", "result_type"))


def unmatched_innings_labels(spark: SparkSession, root: str) -> DataFrame:
    """Innings whose normalised label equals neither team of the staged match."""
    staged = staged_matches(spark, root).select("match_id", "team_1", "team_2")
    inn = _scores(spark, root).select("match_id", "innings_order", "team_name")
    label = cf.normalize_key("team_name")

    def hits(team: str):
        return F.coalesce(label == cf.normalize_key(team), F.lit(False))

    return (inn.join(staged, "match_id", "inner")
            .where(~hits("team_1") & ~hits("team_2"))
            .select("match_id", "innings_order", "team_name", "team_1", "team_2"))


def team_innings_totals(spark: SparkSession, root: str) -> DataFrame:
    """Innings, runs and wickets per normalised innings label."""
    return (_scores(spark, root).groupBy(cf.normalize_key("team_name").alias("team_key"))
            .agg(F.count(F.lit(1)).alias("innings"),
                 F.sum("runs").alias("total_runs"),
                 F.sum("wickets").alias("total_wickets"),
                 F.max("runs").alias("best_runs")))


def local_start_times(spark: SparkSession, root: str) -> DataFrame:
    """Local start date and time of every stored start, against the feed's date."""
    m = scan_table(spark, root, "base_matches").where(F.col("datetimegmt").isNotNull())
    local = cf.local_date("datetimegmt")
    return m.select("match_id", "datetimegmt", "match_date", local.alias("local_date"),
                    cf.local_time("datetimegmt").alias("local_time"),
                    F.datediff(local, F.col("match_date")).alias("date_shift"))


def status_counts_by_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard status counts per local match date (NULL date included)."""
    facts = _facts(spark, root, as_of)
    return facts.groupBy("match_date").agg(*models.status_counts(facts))


def approx_venue_run_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scored innings runs per raw
    (venue_name, city), with the exact innings count.  The quantile sketches
    are combined on the map side, so a busy venue is not collected anywhere."""
    inn = models.innings_with_venue(_facts(spark, root, as_of), _scores(spark, root))
    q = F.percentile_approx("score_runs", [0.5, 0.9], accuracy)
    return (inn.where(F.col("score").isNotNull()).groupBy("venue_name", "city")
            .agg(F.count(F.lit(1)).alias("innings"), q.alias("_q"))
            .select("venue_name", "city", "innings", F.col("_q")[0].cast("int").alias("p50_runs"),
                    F.col("_q")[1].cast("int").alias("p90_runs")))


def team_standings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Standings per normalised team name over the match facts.

    Every staged match counts for each of its (non-null) teams: won when the
    winner names the team, lost when it names the opponent, tied for a tied
    match whose winner names neither side, no_result for 'No Result' and
    'Abandoned', undecided for live or stale matches, unattributed for completed
    ones whose winner is neither side, so the columns add up.  A side listed with no
    opponent still counts as played.  The hot team's rows are combined on
    the map side like any other.
    """
    facts = _facts(spark, root, as_of)
    t1, t2 = cf.normalize_key("team_1"), cf.normalize_key("team_2")
    sides = facts.select(
        F.explode(F.array(F.struct(t1.alias("team"), t2.alias("opponent")),
                          F.struct(t2.alias("team"), t1.alias("opponent")))).alias("s"),
        cf.normalize_key("winner").alias("w"), "result_type")
    rows = sides.select("s.team", "s.opponent", "w", "result_type").where(F.col("team").isNotNull())
    won = F.coalesce(F.col("w") == F.col("team"), F.lit(False))
    lost = F.coalesce(F.col("w") == F.col("opponent"), F.lit(False))
    rt = F.col("result_type")
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(won, 1)).alias("won"),
        F.count(F.when(lost & ~won, 1)).alias("lost"),
        F.count(F.when((rt == cf.MATCH_TIED) & ~won & ~lost, 1)).alias("tied"),
        F.count(F.when(rt.isin(cf.NO_RESULT, cf.ABANDONED), 1)).alias("no_result"),
        F.count(F.when(rt.isin(cf.LIVE, cf.STALE), 1)).alias("undecided"),
        F.count(F.when((rt == cf.COMPLETED) & ~won & ~lost, 1)).alias("unattributed"))


def format_run_rates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scoring rate per raw format and innings label over the innings facts:
    innings with a run rate, their mean and best run rate."""
    rows = models.innings_rows(_facts(spark, root, as_of), _scores(spark, root))
    rated = rows.where(F.col("run_rate").isNotNull())
    return rated.groupBy("matchtype", "innings").agg(
        F.count(F.lit(1)).alias("innings_rated"),
        F.avg("run_rate").alias("mean_run_rate"),
        F.max("run_rate").alias("best_run_rate"))
