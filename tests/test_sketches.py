import os

import pytest
from crease.plans import warehouse
from tests.conftest import data_root


def test_venue_quantiles_against_exact_ranks(spark):
    import math
    root = os.path.join(data_root(), "sf0.01")
    got = warehouse.approx_venue_run_quantiles(spark, root).collect()
    from crease.plans import models
    facts = models.match_facts(spark.read.parquet(f"{root}/base_matches.parquet"), "2026-09-20")
    inn = models.innings_with_venue(facts, spark.read.parquet(f"{root}/base_scores.parquet"))
    values = {}
    for r in inn.where("score is not null").collect():
        values.setdefault((r.venue_name, r.city), []).append(r.score_runs)
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.venue_name, r.city)]
        n = len(vals)
        assert r.innings == n
        known = sorted(v for v in vals if v is not None)
        tol = max(1, math.ceil(0.01 * n))
        for p, q in ((0.5, r.p50_runs), (0.9, r.p90_runs)):
            rank = math.ceil(p * len(known))
            lo, hi = known[max(rank - 1 - tol, 0)], known[min(rank - 1 + tol, len(known) - 1)]
            assert lo <= q <= hi
