"""Declared schemas of the feed, the clean layer and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw poll rows as the landing job receives them.
POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# One innings element of a match's "score" array.  Numbers are read as text and
# converted afterwards, so "123" and 3.0 survive the parse.
INNINGS_ELEMENT = T.StructType([
    T.StructField("inning", T.StringType()),
    T.StructField("r", T.StringType()),
    T.StructField("w", T.StringType()),
    T.StructField("o", T.StringType()),
])

# One element of the payload's "data" array.  Only the fields the jobs use are
# declared, so the parser skips the rest.
MATCH_ELEMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("matchType", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("dateTimeGMT", T.StringType()),
    T.StructField("teams", T.ArrayType(T.StringType())),
    T.StructField("matchStarted", T.BooleanType()),
    T.StructField("matchEnded", T.BooleanType()),
    T.StructField("score", T.ArrayType(INNINGS_ELEMENT)),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.ArrayType(MATCH_ELEMENT)),
])

# The warehouse match table; merge key (match_id, fetch_date).
MATCH_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("team_1", T.StringType()),
    T.StructField("team_2", T.StringType()),
    T.StructField("match_name", T.StringType()),
    T.StructField("matchtype", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("datetimegmt", T.TimestampNTZType()),
    T.StructField("matchstarted", T.BooleanType()),
    T.StructField("matchended", T.BooleanType()),
    T.StructField("fetch_date", T.DateType()),
])
MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]
MATCH_KEY = ["match_id", "fetch_date"]

# The warehouse score table; merge key (match_id, innings_order).
SCORE_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("innings_order", T.IntegerType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("wickets", T.IntegerType()),
    T.StructField("overs", T.DoubleType()),
])
SCORE_COLUMNS = [f.name for f in SCORE_SCHEMA.fields]
SCORE_KEY = ["match_id", "innings_order"]

# Clean layer: the warehouse columns plus the Asia/Kolkata day of the poll.
MATCH_BATCH_COLUMNS = MATCH_COLUMNS + ["batch_date"]
SCORE_BATCH_COLUMNS = ["batch_date"] + SCORE_COLUMNS
MATCH_BATCH_SCHEMA = T.StructType(MATCH_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])
SCORE_BATCH_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType())] + SCORE_SCHEMA.fields)

# Declared text lengths of the warehouse match table (VARCHAR limits).
MATCH_LENGTH_LIMITS = {
    "match_id": 100,
    "team_1": 100,
    "team_2": 100,
    "match_name": 255,
    "matchtype": 50,
    "status": 255,
    "venue_name": 255,
    "city": 100,
}
SCORE_LENGTH_LIMITS = {"match_id": 100, "team_name": 100}

# Columns that break ties between rows of one match that share the greatest
# fetch date, in the order they are compared (each greatest first, NULL last).
STAGING_TIE_COLUMNS = [
    "status", "matchended", "datetimegmt", "match_date", "team_1", "team_2",
    "match_name", "matchtype", "venue_name", "city", "matchstarted",
]

# The quarantine of rejected polls, partitioned by batch_date.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("batch_date", T.DateType()),
])

# Landed polls: each day's last accepted body and the poll it came from.
LANDED_POLL_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
LANDED_COLUMNS = [f.name for f in LANDED_POLL_SCHEMA.fields]
LANDED_INDEX_COLUMNS = ["batch_date", "poll_id", "polled_at"]
