"""Team ratings from a graph of results: a win counts by the rating of the team it was against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.keys import normalize_key
from crease.plans import models
from crease.plans.warehouse import DEFAULT_AS_OF
from crease.session import cut_lineage
from crease.sources.tables import scan_table

#: Greatest relative distance of a rating from the exact solution.
PRECISION = 1e-6
PASSES_PER_JOB = 8


def results(facts: DataFrame) -> DataFrame:
    """(winner, loser, matches) per pair, over matches that exactly one of two named teams won.

    Names are compared trimmed and lower-cased.
    """
    one, two, won = normalize_key("team_1"), normalize_key("team_2"), normalize_key("winner")
    loser = F.when((won == one) & (won != two), two).when((won == two) & (won != one), one)
    return (facts.select(won.alias("winner"), loser.alias("loser")).where("loser IS NOT NULL")
            .groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("matches")))


def rate_teams(pairs: DataFrame, d: float = 0.85) -> DataFrame:
    """Team, wins, losses and rating from :func:`results`.

    A team hands the share ``d`` of its rating to the teams it lost to, in
    proportion to those losses, or to all teams if it never lost; the rest is
    spread evenly.  Ratings add up to 1.  Every pass works on one row per pair
    of teams, so its cost doesn't depend on the number of matches.

    What teams without a loss hand to all raises every rating by one factor, so
    it is left out and made up for by the final division by the total.  Several
    passes run as one job, and between jobs the values are scaled so that their
    total fits.  Passes end when none changes a value by more than half of
    ``PRECISION`` times the 1 that every team starts from; all later passes
    together then change no rating by more than that precision.
    """
    if not 0 <= d < 1:
        raise ValueError("d must be at least 0 and less than 1")
    pairs = cut_lineage(pairs)
    none = F.lit(0).cast("long")
    sides = (pairs.select(F.col("winner").alias("team"), F.col("matches").alias("wins"), none.alias("losses"))
             .unionByName(pairs.select(F.col("loser").alias("team"), none.alias("wins"), F.col("matches").alias("losses"))))
    teams = cut_lineage(sides.groupBy("team").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses")))
    n = teams.count()
    # A share of nothing from each team to itself keeps teams without a win in every pass.
    shares = cut_lineage(pairs.join(teams, pairs["loser"] == teams["team"])
                         .select("winner", "loser", (F.col("matches") / F.col("losses")).alias("share"))
                         .unionByName(teams.select(F.col("team").alias("winner"), F.col("team").alias("loser"),
                                                   F.lit(0.0).alias("share"))))
    values, change, total = teams.select("team", F.lit(1 / (1 - d)).alias("value")), 1.0, 1.0
    while n and change > PRECISION / 2:
        for _ in range(PASSES_PER_JOB):
            before = values.select(F.col("team").alias("loser"), "value")
            values = (shares.join(before, "loser").groupBy(F.col("winner").alias("team"))
                      .agg((1 + d * F.sum(F.col("share") * F.col("value"))).alias("value"),
                           F.max(F.when(F.col("winner") == F.col("loser"), F.col("value"))).alias("before")))
        values = cut_lineage(values)
        change, total, last = values.agg(F.max(F.abs(F.col("value") - F.col("before"))), F.sum("value"), F.sum("before")).first()
        if change > PRECISION / 2:
            values = values.withColumn("value", F.col("value") * (n / (n + last - total)))
    return teams.join(values, "team").select("team", "wins", "losses", (F.col("value") / total).alias("rating"))


def team_ratings(spark: SparkSession, root: str, d: float = 0.85, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rate teams by whom they beat, over all decided matches of the match table."""
    return rate_teams(results(models.match_facts(scan_table(spark, root, "base_matches"), as_of)), d)
