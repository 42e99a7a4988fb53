"""Versions of a match.  The polls are made up for the test."""

import datetime as dt
import json

from crease.plans.match_versions import versions


def _poll(poll_id, day, hour, *listings):
    body = json.dumps({"status": "success", "data": [{"id": i, "status": s} for i, s in listings]})
    return poll_id, dt.datetime(2026, 5, day, hour), body


def _versions(spark, polls):
    rows = versions(spark.createDataFrame(polls, "poll_id long, polled_at timestamp_ntz, body string")).collect()
    at = lambda t: t and (t.day, t.hour)
    return sorted((r.match_id, r.poll_id, at(r.valid_from), at(r.valid_to), r.listings, r.status) for r in rows)


def test_versions_follow_the_time_of_polls(spark):
    polls = [
        _poll(1, 1, 9, ("a", "toss"), ("a", "ignored"), ("b", None)),
        _poll(2, 1, 23, ("a", "toss")),
        _poll(3, 2, 1, ("a", "toss"), (None, "no id")),
        _poll(4, 2, 5),
        _poll(5, 2, 9, ("a", "live"), ("b", None)),
        _poll(6, 3, 9, ("a", "toss")),
        (7, dt.datetime(2026, 5, 3, 10), "<html>"),
    ]
    want = [("a", 1, (1, 9), (2, 9), 3, "toss"), ("a", 5, (2, 9), (3, 9), 1, "live"),
            ("a", 6, (3, 9), None, 1, "toss"), ("b", 1, (1, 9), None, 2, None)]
    assert _versions(spark, polls) == want
    late = _poll(8, 2, 0, ("a", "delayed"))
    assert _versions(spark, [*polls, late]) == sorted([
        ("a", 1, (1, 9), (2, 0), 2, "toss"), ("a", 8, (2, 0), (2, 1), 1, "delayed"), ("a", 3, (2, 1), (2, 9), 1, "toss"),
        *want[1:]])


def test_no_polls_give_no_versions(spark):
    assert _versions(spark, []) == []
