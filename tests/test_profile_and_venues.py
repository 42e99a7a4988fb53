"""Field profile and venue directory on small made-up rows with known answers."""

import datetime as dt

from crease.plans.field_profile import field_profile
from crease.plans.venue_directory import build_directory
from crease.schemas import POLL_SCHEMA

DAY = dt.date(2026, 7, 1)
NEXT = dt.date(2026, 7, 2)
BODIES = [
    '{"data": [{"id": "a", "Id": 1, "id": 2.5, "score": [{"r": null}, 7, {}]}, "x", [1]], "info": {"n": []}}',
    '{"data": {"id": "no list"}, "info": []}',
    '{"data": [{"id": true, "score": "none"}, {}]}',
    '{"status": "failure", "data": [{"other": 1}]}',
    "not JSON",
]


def test_fields_of_every_level(spark):
    polls = [(i, dt.datetime(2026, 7, 1 + (i > 0), 3), body) for i, body in enumerate(BODIES)]
    got = sorted(map(tuple, field_profile(spark.createDataFrame(polls, POLL_SCHEMA)).collect()))
    assert got == sorted([
        ("poll", "data", "array", 2, DAY, NEXT), ("poll", "data", "object", 1, NEXT, NEXT),
        ("poll", "info", "object", 1, DAY, DAY), ("poll", "info", "array", 1, NEXT, NEXT), ("poll", "info", "absent", 1, NEXT, NEXT),
        ("match", "id", "number", 1, DAY, DAY), ("match", "id", "boolean", 1, NEXT, NEXT), ("match", "id", "absent", 1, NEXT, NEXT),
        ("match", "Id", "number", 1, DAY, DAY), ("match", "Id", "absent", 2, NEXT, NEXT),
        ("match", "score", "array", 1, DAY, DAY), ("match", "score", "string", 1, NEXT, NEXT), ("match", "score", "absent", 1, NEXT, NEXT),
        ("innings", "r", "null", 1, DAY, DAY), ("innings", "r", "absent", 1, DAY, DAY)])
    assert field_profile(spark.createDataFrame([], POLL_SCHEMA)).collect() == []


def test_spellings_of_one_ground(spark):
    rows = [("m1", "Green Park, Leeds", "Leeds"), ("m1", " GREEN PARK ", "leeds "), ("m2", "Green Park, Leeds", None),
            ("m3", "Green Park", ""), ("m4", "Hill, North Town, Leeds", None), ("m4", "Bay", "North Town, Leeds"),
            ("m5", "Twin Field", "York"), ("m6", "Twin Field", "Bath"), ("m7", "Twin Field", None),
            ("m8", "Leeds", None), ("m9", None, "Leeds"), ("m1", "Éden, Bath, Bath", "BATH")]
    got = build_directory(spark.createDataFrame(rows, "match_id string, venue_name string, city string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("green park", "leeds", 4, 3), ("hill", "north town, leeds", 1, 1), ("bay", "north town, leeds", 1, 1),
        ("twin field", "york", 1, 1), ("twin field", "bath", 1, 1), ("twin field", None, 1, 1), ("leeds", None, 1, 1),
        ("éden, bath", "bath", 1, 1)], key=str)
