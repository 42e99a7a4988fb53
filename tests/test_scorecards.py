"""Innings placed with their team.  Teams and scores are made up for the test."""

from pyspark.sql import functions as F

from crease.plans.scorecards import balls_faced, net_run_rates, placed_innings

INNINGS = "match_id string, innings_order int, team_name string, runs int, wickets int, overs double"
MATCHES = "match_id string, team_1 string, team_2 string"


def _placed(spark, matches, innings):
    rows = placed_innings(spark.createDataFrame(matches, MATCHES), spark.createDataFrame(innings, INNINGS))
    team = F.when(F.col("side") == 1, F.col("team_1")).when(F.col("side") == 2, F.col("team_2"))
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.select("match_id", "innings_order", team, "team_innings").collect()}


def test_labels_find_their_team_whichever_side_it_is(spark):
    innings = [
        ("m", 1, "Ash", 100, 3, 20.0), ("m", 2, "  ASH inning 1 ", 90, 4, 20.0), ("m", 3, "Ash Vale Inning 1", 80, 5, 20.0),
        ("m", 4, "ash vale", 80, 5, 19.0), ("m", 5, "Ashen", 1, 1, 1.0), ("m", 6, None, 2, 1, 1.0), ("m", 7, " ", 2, 1, 1.0),
        ("m", 8, "ASH", 100, 3, 20.0), ("same", 1, "Elm", 5, 1, 1.0), ("none", 1, "Elm", 5, 1, 1.0), ("orphan", 1, "Ash", 5, 1, 1.0),
    ]
    want = {("m", 1): ("Ash", 1), ("m", 2): ("Ash", 2), ("m", 3): ("Ash Vale", 1), ("m", 4): ("Ash Vale", 2),
            ("m", 5): (None, None), ("m", 6): (None, None), ("same", 1): (None, None), ("none", 1): (None, None)}
    matches = [("m", "Ash", "Ash Vale"), ("same", "Elm", "elm "), ("none", None, "")]
    assert _placed(spark, matches, innings) == want
    assert _placed(spark, [(m, b, a) for m, a, b in matches], innings) == want


def test_overs_become_balls(spark):
    rows = spark.createDataFrame([(18.3, 4), (0.5, 0), (20.0, 9), (12.1, 10)], "overs double, wickets int")
    assert [r[0] for r in rows.select(balls_faced("overs", "wickets", F.lit(120))).collect()] == [111, 5, 120, 120]


def test_runs_scored_are_runs_conceded(spark, table_dir):
    totals = net_run_rates(spark, table_dir).groupBy("matchtype").agg(
        F.sum("runs_for"), F.sum("runs_against"), F.sum("balls_faced"), F.sum("balls_bowled")).collect()
    assert totals
    assert all(r[1] == r[2] and r[3] == r[4] for r in totals)
