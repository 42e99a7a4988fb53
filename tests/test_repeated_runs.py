"""Runs over parts of the data, in any order and repeated, end like one run over all of it."""

import datetime as dt
import json

import pytest

from crease.functions.scoring import json_double, json_int, run_rate
from crease.operators.polls import classify_polls
from crease.plans.feed import clean, land, read_landed, read_quarantine
from crease.schemas import POLL_SCHEMA
from crease.sources.tables import read_staged


def at(hour, day=1):
    return dt.datetime(2026, 7, day, hour)


def body(*matches):
    return json.dumps({"status": "success", "data": list(matches)})


# Invented matches and poll bodies.
OPENER = {"id": "m1", "name": "A vs B", "teams": ["A", "B"], "score": [{"r": 10, "w": 1, "o": 2, "inning": "A"}]}
POLLS = [
    (1, at(3), body(OPENER)),
    (2, at(5), body({"id": "m1", "name": "A vs B", "teams": ["A", "B"]})),
    (3, at(4), '{"status": "failure", "reason": "quota"}'),
    (4, at(3, day=2), body(OPENER)),
    (5, at(4, day=2), "not JSON"),
]


def landed_state(spark, landing):
    return (sorted(tuple(r) for r in read_landed(spark, landing).collect()),
            sorted(tuple(r) for r in read_quarantine(spark, landing).collect()))


@pytest.mark.parametrize("order", [[POLLS[:2], POLLS[2:]], [POLLS[1:], POLLS[:3]]])
def test_landing_in_parts_equals_landing_at_once(spark, tmp_path, order):
    land(spark.createDataFrame(POLLS, POLL_SCHEMA), f"{tmp_path}/once")
    for part in order:
        land(spark.createDataFrame(part, POLL_SCHEMA), f"{tmp_path}/parts")
    want = landed_state(spark, f"{tmp_path}/once")
    assert landed_state(spark, f"{tmp_path}/parts") == want
    assert [r[1] for r in want[0]] == [2, 4] and [r[0] for r in want[1]] == [3, 5]


def test_cleaning_again_clears_innings_that_are_gone(spark, tmp_path):
    land(spark.createDataFrame(POLLS[:1], POLL_SCHEMA), f"{tmp_path}/landing")
    clean(spark, f"{tmp_path}/landing", f"{tmp_path}/clean")
    assert read_staged(spark, f"{tmp_path}/clean/scores").count() == 1
    land(spark.createDataFrame(POLLS[1:2], POLL_SCHEMA), f"{tmp_path}/landing")
    clean(spark, f"{tmp_path}/landing", f"{tmp_path}/clean")
    assert read_staged(spark, f"{tmp_path}/clean/scores").count() == 0
    assert read_staged(spark, f"{tmp_path}/clean/matches").count() == 1


def write_polls(spark, root, polls, mode="overwrite", files=1):
    (spark.createDataFrame(polls, POLL_SCHEMA).repartition(files).write.mode(mode)
     .parquet(f"{root}/feed_polls.parquet"))


@pytest.mark.parametrize("text, accepted", [
    ('{"data": []}', True), (' {"a": 1, "a": 2}\n', True), ('{"data": []}{"x": 1}', False),
    ('{"a": 1} junk }', False), ('{"a": 1}, {"b": 2}', False), ('[{"a": 1}]', False), ("", False), (None, False)])
def test_only_one_whole_object_is_accepted(spark, text, accepted):
    polls = spark.createDataFrame([(1, at(3), text)], POLL_SCHEMA)
    assert classify_polls(polls).first().accepted is accepted


def test_numbers_follow_json_syntax(spark):
    texts = ["12", "3.0", "-1e2", "1.5d", "Infinity", "NaN", "007", " 4", "1e999", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_int("t"), json_double("t")).collect()
    assert [r[0] for r in rows] == [12, 3, -100] + [None] * 7
    assert [r[1] for r in rows] == [12.0, 3.0, -100.0] + [None] * 7


def test_run_rate_of_extreme_overs(spark):
    rows = spark.createDataFrame([(100, 18.3), (100, 1e13), (1, 1e-9), (5, 0.0), (5, None)], "r int, o double")
    assert [r[0] for r in rows.select(run_rate("r", "o")).collect()] == [5.46, 0.0, 1e9, None, None]


def test_landed_files_hold_the_raw_json(spark, tmp_path):
    # Made-up body with a line break and text of several bytes.
    pretty = json.dumps({"data": [{"id": "é1"}]}, indent=2, ensure_ascii=False) + "\n"
    land(spark.createDataFrame([(1, at(3), pretty), *POLLS[3:]], POLL_SCHEMA), str(tmp_path))
    files = {f.parent.name: f for f in tmp_path.glob("raw/*/*.txt")}
    assert files["batch_date=2026-07-01"].read_bytes() == pretty.encode() + b"\n"
    other = files["batch_date=2026-07-02"]
    land(spark.createDataFrame(POLLS[1:2], POLL_SCHEMA), str(tmp_path))
    assert other.exists() and other.read_text() == POLLS[3][2] + "\n"
    assert {r.poll_id: r.body for r in read_landed(spark, str(tmp_path)).collect()} == {2: POLLS[1][2], 4: POLLS[3][2]}
