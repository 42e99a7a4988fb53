import datetime as dt

import pytest
from pyspark.sql import types as T
from crease.schemas import MATCH_COLUMNS, MATCH_SCHEMA

D = dt.date


def m(mid, fetch, status="Live", team_2="B", start=None):
    start = start or (dt.datetime.combine(fetch, dt.time(5)) if fetch else None)
    return (mid, "A", team_2, "A vs B", "t20", status, fetch, "Ground", "City", start, True, False,
            fetch)


def _batches(spark):
    rows = []
    for day in range(1, 6):
        bd = D(2026, 7, day)
        rows.append(m("k1", D(2026, 7, 10), status=f"s{day}") + (bd,))
        rows.append(m(f"n{day}", D(2026, 7, day)) + (bd,))
        rows.append(m("u", None, status=f"u{day % 2}") + (bd,))
        if day % 2:
            rows.append(m("k1", D(2026, 7, 12 - day), status=f"t{day}") + (bd,))
    schema = T.StructType(MATCH_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])
    return spark.createDataFrame(rows, schema)


def test_conform_aligns_and_flags_long_values(spark):
    from crease.schemas import MATCH_LENGTH_LIMITS
    from crease.sources.tables import conform, within_limits
    # Invented rows: one team name is longer than the 100-character limit.
    rows = [("M1", "A" * 101, "x"), ("M2", "B", None)]
    src = spark.createDataFrame(rows, "MATCH_ID string, Team_1 string, Extra string")
    out = conform(src, MATCH_SCHEMA).withColumn("ok", within_limits(MATCH_LENGTH_LIMITS))
    assert out.columns == MATCH_COLUMNS + ["ok"]
    got = {r.match_id: (len(r.team_1), r.team_2, r.ok) for r in out.collect()}
    assert got == {"M1": (101, None, False), "M2": (1, None, True)}
