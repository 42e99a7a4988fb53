"""A hand-worked feed payload run through landing, cleaning, merging and the models."""

import datetime as dt
import json

import pytest
from crease.plans import models
from crease.schemas import MATCH_SCHEMA, POLL_SCHEMA, SCORE_SCHEMA

AS_OF = dt.date(2026, 7, 10)


def _match(mid, teams, kind, status, venue, city, start, ended, score=None, started=True):
    m = {"id": mid, "name": " vs ".join(teams), "matchType": kind, "status": status,
         "venue": venue, "city": city, "date": start[:10], "dateTimeGMT": start,
         "teams": list(teams), "matchStarted": started, "matchEnded": ended}
    if score is not None:
        m["score"] = [{"inning": i, "r": r, "w": w, "o": o} for i, r, w, o in score]
    return m


# Invented matches; each exercises one of the status, staleness and scoring rules.
GOLDEN = [
    _match("m1", ("Zebras", "Antelopes"), "t20", "Antelopes won by 6 wkts", "Central Oval",
           "London", "2026-07-02T18:30:00", True,
           [("Zebras", 150, 8, 20), ("Antelopes", 151, 4, 18.3)]),
    _match("m2", ("Bears", "Lions"), "t20", "Match tied (Lions won the super over)",
           "Central Oval", "London", "2026-07-04T09:00:00", True,
           [("Bears", 160, 5, 20), ("Lions", 160, 9, 19.5)]),
    _match("m3", ("Owls", "Hawks"), "test", "Match drawn", "Fort Ground", None,
           "2026-07-01T04:00:00", True,
           [("Owls", 250, 10, 80), ("Hawks", 300, 10, 100), ("Owls", 99, 2, 30)]),
    _match("m4", ("Foxes", "Wolves"), "odi", "Match abandoned", "Harbour Park", " Galle ",
           "2026-07-05T04:30:00", True, [], started=False),
    _match("m5", ("Cranes", "Storks"), "odi", "Cranes opt to bat", "Lake Field", "Atlantis",
           "2026-07-10T05:00:00", False, [("Cranes", 0, 0, 0)]),
    _match("m6", ("Cranes", "Foxes"), "odi", "Innings break", "Lake Field", "Atlantis",
           "2026-07-08T05:00:00", None, [("Cranes Inning 1", 201, 7, 50)]),
    _match("m7", ("Bears", "Owls"), "t20", "No result (rain)", "Lake Field", "Atlantis",
           "2026-07-06T05:00:00", True),
    _match(None, ("Bears", "Owls"), "t20", "Scheduled", "Lake Field", "Atlantis",
           "2026-07-11T05:00:00", False, [("Bears", 1, 0, 0.1)]),
]


def _run_root(spark, tmp_path, body):
    root = str(tmp_path / "tables")
    polls = spark.createDataFrame([(1, dt.datetime(2026, 7, 10, 4, 0), body)], POLL_SCHEMA)
    polls.write.parquet(f"{root}/feed_polls.parquet")
    spark.createDataFrame([], MATCH_SCHEMA).write.parquet(f"{root}/base_matches.parquet")
    spark.createDataFrame([], SCORE_SCHEMA).write.parquet(f"{root}/base_scores.parquet")
    return root


def test_run_batch_gate_fails_after_writing(spark, tmp_path):
    from crease.operators.quality import QualityGateError
    from crease.plans.pipeline import run_batch
    one_team = dict(GOLDEN[0], id="solo", teams=["Zebras"])
    root = _run_root(spark, tmp_path, json.dumps({"data": [one_team]}))
    with pytest.raises(QualityGateError, match="team_2"):
        run_batch(spark, root, day="2026-07-10", as_of=AS_OF, enforce=True)
