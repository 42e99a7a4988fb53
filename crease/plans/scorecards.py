"""Scorecards: every innings with the team that batted, and what follows from them.

Feeds label an innings with the team's name, often with a suffix ("<team>
Inning 1") and in any case.  The scoreboard mart only knows labels that equal
the name; here a label also fits when it begins with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions import normalize_key
from crease.plans import models
from crease.plans.warehouse import DEFAULT_AS_OF
from crease.sources.tables import scan_table

#: Balls of a full innings per limited-overs format.
FORMAT_BALLS = {"t10": 60, "t20": 120, "odi": 300}


def _key(text: str) -> Column:
    return F.nullif(normalize_key(text), F.lit(""))


def _fits(team: str) -> Column:
    label, name = F.col("label"), _key(team)
    return F.coalesce((label == name) | label.startswith(F.concat(name, F.lit(" "))), F.lit(False))


def placed_innings(matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Innings of ``matches`` with ``side`` (1 or 2, the team that batted) and ``team_innings``.

    Copies of an innings (a match listed twice has each of them twice) count
    once, as the one with the least ``innings_order``.  ``side`` and
    ``team_innings`` are NULL where no team fits the label or both teams have
    the same name.  One shuffle by match serves the join and both windows.
    """
    rows = matches.join(scores, "match_id").withColumn("label", _key("team_name"))
    order = [F.col("innings_order").asc_nulls_first(), F.col("team_name").asc_nulls_first()]
    copies = Window.partitionBy("match_id", "label", "runs", "wickets", "overs").orderBy(*order)
    first, second = _fits("team_1"), _fits("team_2")
    longer = F.length(_key("team_1")) > F.length(_key("team_2"))
    side = (F.when(_key("team_1") == _key("team_2"), None)
            .when(first & (~second | longer), 1).when(second, 2))
    one_each = (rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
                .withColumn("side", side))
    number = F.row_number().over(Window.partitionBy("match_id", "side").orderBy(*order))
    return (one_each.withColumn("team_innings", F.when(F.col("side").isNotNull(), number))
            .drop("_copy", "label"))


def scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Every innings of every match with its team and the number of that team's innings."""
    matches = models.staged_matches(scan_table(spark, root, "base_matches")).select("match_id", "team_1", "team_2")
    rows = placed_innings(matches, scan_table(spark, root, "base_scores"))
    team = F.when(F.col("side") == 1, F.col("team_1")).when(F.col("side") == 2, F.col("team_2"))
    return rows.select("match_id", "innings_order", team.alias("team"), "team_innings",
                       "team_name", "runs", "wickets", "overs")


def balls_faced(overs: str, wickets: str, full: Column) -> Column:
    """Balls of an innings from overs in cricket notation (18.3 is 18 overs and
    3 balls); a side that is all out counts as having faced all of them."""
    whole = F.floor(overs)
    return F.when(F.col(wickets) >= 10, full).otherwise(whole * 6 + F.round((F.col(overs) - whole) * 10)).cast("long")


def net_run_rates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs per over scored minus conceded, for every team and limited-overs format.

    Finished matches count in which the first innings of both sides is known.
    """
    known = normalize_key("matchtype")
    facts = (models.match_facts(scan_table(spark, root, "base_matches"), as_of)
             .where("matchended").where(~F.col("result_type").isin("Abandoned", "No Result"))
             .where(known.isin(*FORMAT_BALLS))
             .select("match_id", "team_1", "team_2", known.alias("matchtype")))
    full = F.lit(None)
    for name, balls in FORMAT_BALLS.items():
        full = F.when(F.col("matchtype") == name, balls).otherwise(full)
    innings = placed_innings(facts, scan_table(spark, root, "base_scores")).where("team_innings = 1").dropna(
        subset=["runs", "wickets", "overs"])
    figures = innings.select("match_id", "matchtype", "team_1", "team_2", "side", F.struct(
        F.col("runs").cast("long").alias("runs"), balls_faced("overs", "wickets", full).alias("balls")).alias("f"))
    both = (figures.groupBy("match_id").agg(
        *[F.first(c).alias(c) for c in ("matchtype", "team_1", "team_2")],
        *[F.max(F.when(F.col("side") == s, F.col("f"))).alias(f"f{s}") for s in (1, 2)])
        .where("f1 IS NOT NULL AND f2 IS NOT NULL"))
    sides = both.select("matchtype", F.inline(F.array(*[F.struct(
        normalize_key(f"team_{a}").alias("team"), F.col(f"f{a}").alias("own"), F.col(f"f{b}").alias("other"))
        for a, b in ((1, 2), (2, 1))])))
    totals = sides.groupBy("team", "matchtype").agg(
        F.count("*").alias("matches"),
        F.sum("own.runs").alias("runs_for"), F.sum("own.balls").alias("balls_faced"),
        F.sum("other.runs").alias("runs_against"), F.sum("other.balls").alias("balls_bowled"))
    scored, faced, conceded, bowled = (F.col(c).cast("double") for c in
                                       ("runs_for", "balls_faced", "runs_against", "balls_bowled"))
    return totals.withColumn("net_run_rate", F.try_divide(
        6 * (scored * bowled - conceded * faced), faced * bowled))
