"""Team ratings agree with a direct solution of their equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.plans import ratings
from crease.plans.warehouse import match_facts


def solved(pairs, d=0.85):
    """Ratings by elimination: (I - d M) x = (1 - d) / n."""
    teams = sorted({t for w, l, _ in pairs for t in (w, l)})
    n = len(teams)
    flow = np.zeros((n, n))
    for winner, loser, matches in pairs:
        flow[teams.index(winner), teams.index(loser)] += matches
    lost = flow.sum(axis=0)
    flow = np.where(lost > 0, flow / np.where(lost > 0, lost, 1), 1 / n)
    return dict(zip(teams, np.linalg.solve(np.eye(n) - d * flow, np.full(n, (1 - d) / n))))


def test_ratings_of_the_match_table(spark, table_dir):
    pairs = {}
    for r in match_facts(spark, table_dir).collect():
        names = [None if t is None else t.strip(" ").lower() for t in (r.winner, r.team_1, r.team_2)]
        if None not in names and names[1:].count(names[0]) == 1:
            loser = names[2] if names[0] == names[1] else names[1]
            pairs[names[0], loser] = pairs.get((names[0], loser), 0) + 1
    pairs = [(*teams, matches) for teams, matches in pairs.items()]
    want = solved(pairs)
    got = {r.team: r for r in ratings.team_ratings(spark, table_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[t].rating - x) <= 1e-6 * x for t, x in want.items())
    assert abs(sum(r.rating for r in got.values()) - 1) < 1e-9
    assert all((r.wins, r.losses) == tuple(sum(m for *teams, m in pairs if teams[k] == t) for k in (0, 1))
               for t, r in got.items())


# Made-up results; only the first three have one winner among two teams.
FACTS = [("A", "a ", "B"), ("b", "A", "B"), ("É", "é", "A"), ("A", "A", "A"), ("A", "A", None), (None, "A", "B"), ("C", "A", "B")]


def test_sides_may_be_swapped(spark):
    facts = spark.createDataFrame(FACTS, "winner string, team_1 string, team_2 string")
    swapped = facts.select("winner", F.col("team_2").alias("team_1"), F.col("team_1").alias("team_2"))
    pairs = sorted(map(tuple, ratings.results(facts).collect()))
    assert pairs == sorted(map(tuple, ratings.results(swapped).collect())) == [("a", "b", 1), ("b", "a", 1), ("é", "a", 1)]


def test_no_decided_match(spark):
    facts = spark.createDataFrame(FACTS[3:], "winner string, team_1 string, team_2 string")
    assert ratings.rate_teams(ratings.results(facts)).collect() == []
    with pytest.raises(ValueError):
        ratings.rate_teams(ratings.results(facts), d=1)
