"""Hand-worked rows for the audits and reports."""

import datetime as dt
import json

from crease.plans import audit, warehouse
from crease.schemas import (MATCH_BATCH_SCHEMA, MATCH_COLUMNS, MATCH_SCHEMA, POLL_SCHEMA, SCORE_BATCH_SCHEMA,
                            SCORE_SCHEMA)


def day(n):
    return dt.date(2026, 7, n)


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def match(match_id, start_day, status="A won by 3 runs", ended=True, teams=("A", "B")):
    """An invented match, started at 04:00 UTC."""
    values = {"match_id": match_id, "team_1": teams[0], "team_2": teams[1], "match_name": f"{match_id} name",
              "matchtype": "t20", "status": status, "match_date": day(start_day), "venue_name": "Ground",
              "city": "London", "datetimegmt": dt.datetime(2026, 7, start_day, 4), "matchstarted": True,
              "matchended": ended, "fetch_date": day(start_day)}
    return tuple(values[c] for c in MATCH_COLUMNS)


def test_first_live_poll_counts(spark, tmp_path):
    def body(*rows):
        return json.dumps({"data": [{"id": i, "matchType": kind, "matchStarted": on, "dateTimeGMT": start}
                                    for i, kind, on, start in rows]})

    at = lambda h, m=0: dt.datetime(2026, 7, 1, h, m)
    start = "2026-07-01T10:00:00"
    # Invented polls: 3 arrives last but was made first among those that show m1 as started.
    write(spark, tmp_path, "feed_polls", [
        (1, at(9), body(("m1", "t20", False, start), ("m2", "t20", True, start))),
        (2, at(11), body(("m1", "t20", True, start), ("m3", None, True, "TBD"))),
        (3, at(10, 30), body(("m1", "t20", True, start))),
        (4, at(8), '{"status": "failure"}')], POLL_SCHEMA)
    rows = {r.matchtype: tuple(r)[1:] for r in audit.start_to_first_live_poll(spark, str(tmp_path)).collect()}
    assert rows == {"t20": (2, 0, -15.0, -15.0, 30.0), None: (0, 1, None, None, None)}


def test_too_long_rows_are_kept_apart_whole(spark, tmp_path):
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    write(spark, root, "match_batches", [(*match("m1", 1), day(1)), (*match("m2", 1, "x" * 256), day(1)),
                                         (*match("m2", 1, "x" * 300), day(1))], MATCH_BATCH_SCHEMA)
    write(spark, root, "score_batches", [(day(1), "m1", 1, "A", 1, 0, 1.0)], SCORE_BATCH_SCHEMA)
    rows = audit.load_clean_layer(spark, root, work=work).collect()
    assert [tuple(r) for r in rows] == [("matches", day(1), "m2", "status", 2, 300)]
    assert [r.match_id for r in spark.read.parquet(f"{work}/matches").collect()] == ["m1"]
    assert spark.read.parquet(f"{work}/matches_quarantine").count() == 2


def test_innings_facts_are_ordered(spark, tmp_path):
    write(spark, tmp_path, "base_matches", [match("m1", 1), match("m3", 3), match("m2", 3)], MATCH_SCHEMA)
    write(spark, tmp_path, "base_scores", [(m, i, "A", 10 * i, 1, 2.0) for i in (2, 1) for m in ("m1", "m2", "m3")],
          SCORE_SCHEMA)
    rows = [(r.match_id, r.innings) for r in warehouse.innings_facts(spark, str(tmp_path)).collect()]
    assert rows == [(m, i) for m in ("m2", "m3", "m1") for i in ("1st Innings", "2nd Innings")]


def test_standings_add_up(spark, tmp_path):
    write(spark, tmp_path, "base_matches", [
        match("m1", 1), match("m2", 2, "B won by 3 runs"), match("m3", 3, "Match tied"), match("m4", 4, "no result"),
        match("m5", 5, "Somebody else won by 9 runs"), match("m6", 6, "in play", ended=None)], MATCH_SCHEMA)
    rows = [r.asDict() for r in warehouse.team_standings(spark, str(tmp_path)).collect()]
    assert len(rows) == 2
    for r in rows:
        r.pop("team")
        assert r.pop("played") == sum(r.values()) == 6
