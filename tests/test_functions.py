import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease import functions as cf

STATUS_CASES = [
    # status, winner, result (ended true), margin
    ("Southern Counties won by 5 runs", "Southern Counties", "Match Tied", "won by 5 runs"),
    ("Bears WON BY 2 runs (DLS)", "Bears", "Completed", "WON BY 2 runs (DLS)"),
    ("won by 3 runs", None, "Completed", "won by 3 runs"),
    ("Saint-Lucia won the super over", "Lucia", "Completed", "Won the Super Over"),
    ("Match tied (Lions U19 won the super over)", None, "Match Tied", "Won the Super Over"),
    ("Match tied (Lions won the super over)", "Lions", "Match Tied", "Won the Super Over"),
    ("Abandoned, no result", None, "No Result", None),
    ("Match drawn", None, "Match Tied", None),
    ("No-result (rain)", None, "No Result", None),
    (None, None, "Completed", None),
    ("A won by 1 run, B won by 2 runs", "A", "Completed", "won by 1 run, B won by 2 runs"),
]


@pytest.mark.parametrize("status,winner,result,margin", STATUS_CASES)
def test_status_parsing(spark, status, winner, result, margin):
    df = spark.createDataFrame([(status, True, dt.date(2026, 7, 1))],
                               "status string, ended boolean, d date")
    row = df.select(cf.winner("status").alias("w"),
                    cf.result_type("status", "ended", "d", F.lit(dt.date(2026, 7, 10))).alias("r"),
                    cf.win_margin("status").alias("m")).first()
    assert (row.w, row.r, row.m) == (winner, result, margin)


def test_result_type_staleness(spark):
    rows = [("Innings break", None, dt.date(2026, 7, 8)), ("Innings break", False, dt.date(2026, 7, 10)),
            ("Innings break", False, None), ("Scheduled", False, dt.date(2026, 7, 20))]
    df = spark.createDataFrame(rows, "status string, ended boolean, d date")
    got = [r[0] for r in df.select(cf.result_type("status", "ended", "d",
                                                  F.lit(dt.date(2026, 7, 10)))).collect()]
    assert got == [cf.STALE, cf.LIVE, cf.LIVE, cf.LIVE]


def test_scores(spark):
    rows = [(150, 8, 20.0), (151, 4, 18.3), (160, 9, 19.5), (0, 0, 0.0), (99, None, 30.0),
            (250, 10, 80.0), (1, 0, 0.1), (None, 3, 5.0)]
    df = spark.createDataFrame(rows, "r int, w int, o double")
    got = df.select(cf.score_text("r", "w").alias("s"), cf.run_rate("r", "o").alias("rr"),
                    cf.score_runs(cf.score_text("r", "w")).alias("sr")).collect()
    assert [g.s for g in got] == ["150/8", "151/4", "160/9", "0/0", None, "250/10", "1/0", None]
    assert [g.rr for g in got] == [7.5, 8.25, 8.21, None, 3.3, 3.13, 10.0, None]
    assert [g.sr for g in got] == [150, 151, 160, 0, None, 250, 1, None]


def test_run_rate_is_half_up_on_exact_quotient(spark):
    # 1.125 runs per over exactly: half-up gives 1.13 where binary rounding may give 1.12.
    df = spark.createDataFrame([(9, 8.0), (201, 50.0), (37, 16.0)], "r int, o double")
    assert [r[0] for r in df.select(cf.run_rate("r", "o")).collect()] == [1.13, 4.02, 2.31]


def test_json_numbers(spark):
    df = spark.createDataFrame([("12",), ("3.0",), ("3.5",), ("abc",), (None,), ("1e2",), ("NaN",),
                                ("99999999999",)], "t string")
    assert [r[0] for r in df.select(cf.json_int("t")).collect()] == [12, 3, None, None, None, 100,
                                                                     None, None]


def test_times(spark):
    df = spark.createDataFrame([("2026-07-02T18:30:00",), ("TBD",), ("2026-07-02",),
                                ("2026-07-02T23:45",), ("2026-02-30T10:00:00",)], "t string")
    ts = cf.parse_iso_datetime("t")
    got = df.select(ts.alias("ts"), cf.local_date(ts).alias("d"), cf.local_time(ts).alias("tm")).collect()
    assert got[0].ts == dt.datetime(2026, 7, 2, 18, 30)
    assert (got[0].d, got[0].tm) == (dt.date(2026, 7, 3), "00:00")
    assert got[1].ts is None and got[2].ts is None and got[4].ts is None
    assert (got[3].d, got[3].tm) == (dt.date(2026, 7, 3), "05:15")


def test_normalize_key_is_unicode_aware(spark):
    df = spark.createDataFrame([("  ÉCOLE Tigers ",)], "t string")
    assert df.select(cf.normalize_key("t")).first()[0] == "école tigers"
