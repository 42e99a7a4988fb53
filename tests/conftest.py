import datetime as dt
import decimal
import math
import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("feed_polls", "match_batches", "score_batches", "base_matches", "base_scores")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalize(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        return (2, "nan") if math.isnan(f) else (3, round(f, 6))
    if isinstance(value, dt.datetime):
        return (4, value.isoformat())
    if isinstance(value, dt.date):
        return (5, value.isoformat())
    return (6, str(value))


def canonical(rows):
    return sorted(tuple(normalize(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql):
    cur = con.execute(sql)
    want = cur.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description]
    got = canonical(df.collect())
    want = canonical(want)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]


@pytest.fixture(scope="session")
def spark():
    from crease.session import build_session
    return build_session("local[4]", "crease-tests", 4)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def table_dir(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables below TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="session")
def duck(table_dir):
    return duck_for(table_dir)
