"""What the feed said about a match, and when.

The warehouse keeps a match's latest state only.  Here every state becomes a
version that is valid until the feed says something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators import flatten
from crease.operators.polls import split_payloads
from crease.schemas import MATCH_COLUMNS
from crease.sources.tables import scan_table

STATE_COLUMNS = [c for c in MATCH_COLUMNS if c != "match_id"]


def _merge_equal(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each span with the ones before it that have the same state, within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("polled_at", "poll_id")
    changed = ~F.lag("state").over(order).eqNullSafe(F.col("state"))
    numbered = (spans.withColumn("_changed", changed.cast("int"))
                .withColumn("_span", F.sum("_changed").over(order)))
    first = F.min_by(F.struct("polled_at", "poll_id", "state"), F.struct("polled_at", "poll_id"))
    return (numbered.groupBy(*keys, "_span").agg(first.alias("f"), F.sum("listings").alias("listings"))
            .select(*keys, "f.*", "listings"))


def versions(polls: DataFrame) -> DataFrame:
    """One row per version of a match, from the accepted ones of ``polls``.

    Polls count in the order in which they were made, so one that arrived late
    falls into its place.  Listings are merged day by day first: a fixture
    that every poll lists is spread over as many tasks as there are days, and
    only its changes and one row per day meet.
    """
    keys = ["poll_id", "polled_at"]
    accepted, _ = split_payloads(polls)
    elements = flatten.first_listings(flatten.parse_payloads(accepted, keys), keys)
    listings = flatten.project_matches(elements, keys).select(
        "match_id", *keys, F.to_date("polled_at").alias("_day"), F.struct(*STATE_COLUMNS).alias("state"),
        F.lit(1).cast("long").alias("listings"))
    merged = _merge_equal(_merge_equal(listings, ["match_id", "_day"]), ["match_id"])
    following = F.lead("polled_at").over(Window.partitionBy("match_id").orderBy("polled_at", "poll_id"))
    return merged.select("match_id", "poll_id", F.col("polled_at").alias("valid_from"),
                         following.alias("valid_to"), "listings", "state.*")


def match_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every match in the feed, with the time it was valid."""
    return versions(scan_table(spark, root, "feed_polls"))
