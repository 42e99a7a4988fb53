import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from crease.operators.ordered import consecutive_pairs, prior_max, rank_in_group

T0 = dt.datetime(2026, 3, 1)


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        late = rnd.random() < 0.05
        at = T0 + dt.timedelta(minutes=30 * i - (rnd.randint(60, 2880) if late else 0))
        group = "hot" if rnd.random() < 0.34 else f"g{rnd.randint(0, 50)}"
        rows.append((i * 7 + 3, at, group))
    return rows


def test_prior_max_matches_sequential_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz, grp string")
    got = {r.id: r.prior for r in prior_max(df, "id", "at", "prior", buckets=16).collect()}
    best = None
    for i, at, _ in sorted(rows):
        assert got[i] == best
        best = at if best is None else max(best, at)


def test_consecutive_pairs_match_sorted_neighbours(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz, grp string")
    got = sorted((r.prev_id, r.id) for r in consecutive_pairs(df, ["at", "id"], ["id"], 16).collect())
    order = [i for _, i in sorted((at, i) for i, at, _ in rows)]
    assert got == sorted(zip(order, order[1:]))


def test_rank_in_group_spreads_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz, grp string")
    got = rank_in_group(df, "grp", "id", buckets=16).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "at", "grp"]).sort_values("id")
    pdf["before"] = pdf.groupby("grp").cumcount()
    pdf["first"] = pdf.groupby("grp")["id"].transform("min")
    merged = got.merge(pdf, on="id")
    assert len(merged) == len(rows)
    assert (merged["_before"] == merged["before"]).all()
    assert (merged["_first"] == merged["first"]).all()
    assert (merged["grp_x"] == "hot").mean() > 0.3


def test_buckets_do_not_split_ties(spark):
    rows = [(i, T0 + dt.timedelta(hours=i // 500)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz")
    got = consecutive_pairs(df, ["at", "id"], ["id"], 8)
    assert got.count() == len(rows) - 1
    assert got.where(F.col("id") != F.col("prev_id") + 1).count() == 0
