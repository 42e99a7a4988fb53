import datetime as dt

from crease.operators.polls import DEFAULT_REASON, classify_polls
from crease.plans.feed import land, read_landed, read_quarantine
from crease.schemas import POLL_SCHEMA

T0 = dt.datetime(2026, 7, 1, 10, 0)

# Invented feed responses, including deliberately broken ones.
BODIES = [
    ('{"status": "failure", "reason": "quota"}', False, "quota"),
    ('{"error": null, "data": []}', False, DEFAULT_REASON),
    ('{"error": "partial outage", "data": [], "status": "success"}', False, "partial outage"),
    ('{"status": "failure", "reason": "", "error": "down"}', False, "down"),
    ('{"status": "failure", "reason": 12}', False, DEFAULT_REASON),
    ("<html><body>502</body></html>", False, DEFAULT_REASON),
    ("", False, DEFAULT_REASON),
    (None, False, DEFAULT_REASON),
    ('{"data": [{"id": "x"', False, DEFAULT_REASON),
    ('{"a": 1} trailing', False, DEFAULT_REASON),
    ('[{"id": "x"}]', False, DEFAULT_REASON),
    ('{"status": "success"}', True, None),
    ('{"data": [], "status": "Failure"}', True, None),
    ('{"data": [{"id": "m1"}]}', True, None),
]


def test_verdicts(spark):
    rows = [(i, T0 + dt.timedelta(minutes=i), b) for i, (b, _, _) in enumerate(BODIES)]
    got = classify_polls(spark.createDataFrame(rows, POLL_SCHEMA)).orderBy("poll_id").collect()
    assert [(r.accepted, r.reason) for r in got] == [(a, why) for _, a, why in BODIES]


def test_land_keeps_last_accepted_per_local_day(spark, tmp_path):
    # Invented polls; poll 3 arrives late (older polled_at) and must not replace poll 2.
    day = dt.datetime(2026, 7, 1, 2, 0)
    polls = [
        (1, day, '{"data": [], "n": 1}'),
        (2, day + dt.timedelta(hours=5), '{"data": [], "n": 2}'),
        (3, day + dt.timedelta(hours=1), '{"data": [], "n": 3}'),
        (4, day + dt.timedelta(hours=6), '{"status": "failure", "reason": "quota"}'),
        (5, day + dt.timedelta(hours=20), '{"data": [], "n": 5}'),
        (6, day + dt.timedelta(hours=5), '{"data": [], "n": 6}'),
    ]
    landing = str(tmp_path / "landing")
    land(spark.createDataFrame(polls, POLL_SCHEMA), landing)
    landed = {r.batch_date: r.poll_id for r in read_landed(spark, landing).collect()}
    # 02:00 UTC + 20h = 22:00 UTC, which is the next Asia/Kolkata day.
    assert landed == {dt.date(2026, 7, 1): 6, dt.date(2026, 7, 2): 5}
    assert [r.poll_id for r in read_quarantine(spark, landing).collect()] == [4]


def test_land_replaces_only_days_present(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = [(1, dt.datetime(2026, 7, 1, 3), '{"data": [], "v": 1}'),
             (2, dt.datetime(2026, 7, 2, 3), '{"data": [], "v": 1}')]
    land(spark.createDataFrame(first, POLL_SCHEMA), landing)
    land(spark.createDataFrame([(3, dt.datetime(2026, 7, 2, 4), '{"data": [], "v": 2}')],
                               POLL_SCHEMA), landing)
    landed = {r.batch_date: r.poll_id for r in read_landed(spark, landing).collect()}
    assert landed == {dt.date(2026, 7, 1): 1, dt.date(2026, 7, 2): 3}
