"""Laws the jobs promise, checked on the mid-size and odd table sets, and
independence of the results from the number of shuffle partitions."""

import os

import pytest
from pyspark.sql import functions as F

from crease.plans import warehouse
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables below TEST_DATA_DIR")
    return folder


def test_buckets_plus_stale_equal_total(spark, root):
    d = warehouse.dashboard_summary(spark, root).first()
    stale = warehouse.stale_matches(spark, root).count()
    assert (d.live_matches + d.completed_matches + d.abandoned_matches + d.no_result_matches
            + stale) == d.total_matches


def test_matches_played_sum_to_facts(spark, root):
    facts = warehouse.match_facts(spark, root).count()
    played = warehouse.venue_innings_averages(spark, root).agg(F.sum("matches_played")).first()[0]
    assert played == facts
    by_country = warehouse.country_coverage(spark, root).agg(F.sum("matches")).first()[0]
    assert by_country == facts


def test_day_totals_sum_to_dashboard_total(spark, root):
    total = warehouse.dashboard_summary(spark, root).first().total_matches
    days = warehouse.status_counts_by_day(spark, root).agg(F.sum("total_matches")).first()[0]
    assert days == total


def test_innings_sum_to_score_rows(spark, root):
    rows = spark.read.parquet(f"{root}/base_scores.parquet").count()
    assert warehouse.team_innings_totals(spark, root).agg(F.sum("innings")).first()[0] == rows


def test_outcome_parsing_is_total(spark, root):
    outcomes = warehouse.status_outcomes(spark, root)
    assert outcomes.where(F.col("winner").isNotNull() & F.col("text_result").isNull()).count() == 0
    assert outcomes.where(F.col("winner").isNotNull() & F.col("win_margin").isNull()).count() == 0
    won = outcomes.where(F.lower("status").contains(" won by "))
    assert won.where(F.col("text_result").isNull()).count() == 0
