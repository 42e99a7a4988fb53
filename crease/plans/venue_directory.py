"""One directory of venues from the spellings in feed and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.keys import normalize_key
from crease.session import cut_lineage
from crease.sources.tables import scan_table
from crease.streaming.polls import accepted_polls, poll_matches

RAW = ["venue_name", "city"]


def unify_spellings(spellings: DataFrame) -> DataFrame:
    """Distinct raw (venue_name, city) pairs with the ``venue`` and ``town`` they stand for.

    Names are trimmed and lower-cased.  A missing city is read off the venue's
    end, where the longest known city counts, and else taken from the same
    venue's other spellings if these agree.  A venue doesn't repeat its city.

    Every ending of a venue that could be a city is looked up by equality, so
    no venue is compared with all cities.
    """
    city = F.nullif(normalize_key("city"), F.lit(""))
    pairs = spellings.select(*RAW, normalize_key("venue_name").alias("venue"), city.alias("town"))
    known = pairs.select(F.col("town").alias("ending")).where("ending IS NOT NULL").distinct()
    words = F.split("venue", ", ")
    endings = F.transform(F.sequence(F.lit(2), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), ", "))
    read_off = (pairs.where("town IS NULL").select("venue").distinct().where(F.size(words) > 1)
                .select("venue", F.explode(endings).alias("ending")).join(known, "ending")
                .groupBy("venue").agg(F.max_by("ending", F.length("ending")).alias("found")))
    named = pairs.join(read_off, "venue", "left").withColumn("town", F.coalesce("town", "found"))
    ending = F.concat(F.lit(", "), F.col("town"))
    cut = F.when(F.endswith("venue", ending), F.expr("left(venue, length(venue) - length(town) - 2)"))
    named = cut_lineage(named.select(*RAW, F.coalesce(cut, "venue").alias("venue"), "town"))
    agreed = (named.groupBy("venue").agg(F.min("town").alias("one"), F.max("town").alias("other"))
              .where("one = other").select("venue", F.col("one").alias("agreed")))
    return named.join(agreed, "venue", "left").select(*RAW, "venue", F.coalesce("town", "agreed").alias("town"))


def build_directory(listed: DataFrame) -> DataFrame:
    """Venues and cities with their spellings and matches, from rows (match_id, venue_name, city).

    Spellings are unified once per raw pair.  A match is counted once per
    venue, in two steps, so a venue with most of the matches is no hot group.
    """
    listed = cut_lineage(listed.where("venue_name IS NOT NULL").select("match_id", *RAW).distinct())
    unified = cut_lineage(unify_spellings(listed.select(*RAW).distinct()))
    same = listed["venue_name"].eqNullSafe(unified["venue_name"]) & listed["city"].eqNullSafe(unified["city"])
    matches = (listed.join(unified, same).select("venue", "town", "match_id").distinct()
               .groupBy("venue", "town").agg(F.count("match_id").alias("matches"), F.lit(0).cast("long").alias("spellings")))
    spellings = unified.groupBy("venue", "town").agg(F.lit(0).cast("long").alias("matches"), F.count(F.lit(1)).alias("spellings"))
    return matches.unionByName(spellings).groupBy("venue", F.col("town").alias("city")).agg(
        F.sum("spellings").alias("spellings"), F.sum("matches").alias("matches"))


def venue_directory(spark: SparkSession, root: str) -> DataFrame:
    """Unify the venues of the match table and of every accepted poll."""
    columns = ["match_id", *RAW]
    polled = poll_matches(accepted_polls(scan_table(spark, root, "feed_polls"))).select(*columns)
    return build_directory(scan_table(spark, root, "base_matches").select(*columns).unionByName(polled))
