"""Flattening of feed payloads into clean match and innings rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import json_double, json_int
from crease.functions.timefmt import parse_iso_date, parse_iso_datetime
from crease.schemas import MATCH_COLUMNS, PAYLOAD_SCHEMA


def parse_payloads(bodies: DataFrame, keys: list[str], body_col: str = "body") -> DataFrame:
    """Parse body text with the declared payload schema: ``keys`` + ``data``."""
    parsed = F.from_json(F.col(body_col), PAYLOAD_SCHEMA)
    return bodies.select(*keys, parsed["data"].alias("data"))


def require_data(payloads: DataFrame) -> DataFrame:
    """Skip payloads without a ``data`` array."""
    return payloads.where(F.col("data").isNotNull())


def drop_null_ids(df: DataFrame, column: str = "match_id") -> DataFrame:
    """Remove rows without a match id."""
    return df.where(F.col(column).isNotNull())


def team_at(teams, i: int):
    """The i-th team of the array, NULL when the array is shorter or NULL."""
    return F.get(F.col(teams) if isinstance(teams, str) else teams, i)


def explode_matches(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``data`` element with a non-null id, repeats kept, with its
    position in the array (``_elem``)."""
    elems = require_data(payloads).select(*keys, F.posexplode("data").alias("_elem", "m"))
    return drop_null_ids(elems, "m.id")


def first_listings(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """As :func:`explode_matches`, with only the first listing of every match in an array.

    Repeats are dropped inside the array, before anything is shuffled: sorted
    by id, they stand side by side.
    """
    ordered = F.sort_array(F.transform("data", lambda m, i: F.struct(m["id"].alias("id"), i.alias("at"), m.alias("m"))))
    before = F.concat(F.array(F.lit(None).cast("string")), ordered["id"])
    first = F.zip_with(ordered, before, lambda x, last: F.when(~x["id"].eqNullSafe(last), x["m"]))
    return explode_matches(payloads.withColumn("data", F.filter(first, lambda m: m.isNotNull())), keys)


def project_matches(elements: DataFrame, keys: list[str]) -> DataFrame:
    """Typed match columns from exploded elements; text is kept as sent."""
    m = F.col("m")
    start = parse_iso_datetime(m["dateTimeGMT"])
    return elements.select(
        *keys,
        m["id"].alias("match_id"),
        team_at(m["teams"], 0).alias("team_1"),
        team_at(m["teams"], 1).alias("team_2"),
        m["name"].alias("match_name"),
        m["matchType"].alias("matchtype"),
        m["status"].alias("status"),
        parse_iso_date(m["date"]).alias("match_date"),
        m["venue"].alias("venue_name"),
        m["city"].alias("city"),
        start.alias("datetimegmt"),
        m["matchStarted"].alias("matchstarted"),
        m["matchEnded"].alias("matchended"),
        start.cast("date").alias("fetch_date"),
    )


def explode_innings(elements: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``score`` element; a null, empty or absent array gives none.
    ``_elem`` and ``_pos`` keep element and array order for numbering."""
    inn = elements.select(*keys, "_elem", F.col("m.id").alias("match_id"),
                          F.posexplode("m.score").alias("_pos", "s"))
    return inn.select(*keys, "_elem", "_pos", "match_id",
                      F.col("s.inning").alias("team_name"),
                      json_int(F.col("s.r")).alias("runs"),
                      json_int(F.col("s.w")).alias("wickets"),
                      json_double(F.col("s.o")).alias("overs"))


def number_innings(innings: DataFrame, partition: list[str]) -> DataFrame:
    """Number a match's innings by label (binary order, NULL first), ties by
    element order then array position, so a match listed twice gets 1..2n."""
    w = Window.partitionBy(*partition).orderBy(
        F.col("team_name").asc_nulls_first(), F.col("_elem").asc(), F.col("_pos").asc())
    return innings.withColumn("innings_order", F.row_number().over(w))


def clean_matches(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """Clean match rows (the 13 warehouse columns after ``keys``)."""
    return project_matches(explode_matches(payloads, keys), keys).select(*keys, *MATCH_COLUMNS)


def clean_scores(payloads: DataFrame, keys: list[str], number_by: list[str]) -> DataFrame:
    """Clean innings rows numbered within ``number_by`` (which must include match_id)."""
    inn = explode_innings(explode_matches(payloads, keys), keys)
    return number_innings(inn, number_by).select(
        *keys, "match_id", F.col("innings_order").cast("int").alias("innings_order"),
        "team_name", "runs", "wickets", "overs")
