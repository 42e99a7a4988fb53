"""Reference SQL (DuckDB dialect) for the warehouse loads, used by the tests.

The history queries state the replay's result in closed form; the dashboard
history rebuilds the match table for every day by brute force.
"""

from crease.plans.warehouse_sql import STAGING_ORDER, STATUS_COUNTS

DAY = "DATE '2026-06-15'"
MATCH_COLS = ["match_id", "team_1", "team_2", "match_name", "matchtype", "status", "match_date",
              "venue_name", "city", "datetimegmt", "matchstarted", "matchended", "fetch_date"]
SCORE_COLS = ["match_id", "innings_order", "team_name", "runs", "wickets", "overs"]


def _cols(alias: str, cols: list[str]) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


def merge_sql(target: str, source: str, cols: list[str], keys: list[str]) -> str:
    on = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    return f"""
SELECT {_cols('t', cols)} FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM ({source}) s WHERE {on})
UNION ALL
SELECT {_cols('s', cols)} FROM ({source}) s LEFT JOIN {target} t ON {on}"""


MERGE_MATCH_BATCH_SQL = merge_sql(
    "base_matches", f"SELECT DISTINCT {', '.join(MATCH_COLS)} FROM match_batches WHERE batch_date = {DAY}",
    MATCH_COLS, ["match_id", "fetch_date"])

MERGE_SCORE_BATCH_SQL = merge_sql(
    "base_scores", f"SELECT DISTINCT {', '.join(SCORE_COLS)} FROM score_batches WHERE batch_date = {DAY}",
    SCORE_COLS, ["match_id", "innings_order"])


def history_sql(target: str, batches: str, cols: list[str], keys: list[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    latest = f"""
SELECT {', '.join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY batch_date DESC) AS rn
  FROM (SELECT DISTINCT * FROM {batches}) d WHERE {present}) x WHERE rn = 1"""
    undated = f"SELECT {', '.join(cols)} FROM (SELECT DISTINCT * FROM {batches}) d WHERE NOT ({present})"
    return f"{merge_sql(target, latest, cols, keys)}\nUNION ALL\n{undated}"


MERGE_HISTORY_MATCHES_SQL = history_sql("base_matches", "match_batches", MATCH_COLS,
                                        ["match_id", "fetch_date"])
MERGE_HISTORY_SCORES_SQL = history_sql("base_scores", "score_batches", SCORE_COLS,
                                       ["match_id", "innings_order"])

_STATE_PER_DAY = f"""
WITH days AS (SELECT DISTINCT batch_date AS d FROM match_batches),
b AS (SELECT DISTINCT * FROM match_batches),
latest AS (
  SELECT * FROM (
    SELECT days.d, b.*, row_number() OVER (PARTITION BY days.d, b.match_id, b.fetch_date
                                           ORDER BY b.batch_date DESC) AS rn
    FROM days JOIN b ON b.batch_date <= days.d WHERE b.fetch_date IS NOT NULL) x
  WHERE rn = 1),
state AS (
  SELECT days.d, {_cols('t', MATCH_COLS)} FROM days, base_matches t
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.d = days.d AND l.match_id = t.match_id
                                           AND l.fetch_date = t.fetch_date)
  UNION ALL
  SELECT l.d, {_cols('l', MATCH_COLS)} FROM latest l
  LEFT JOIN base_matches t ON l.match_id = t.match_id AND l.fetch_date = t.fetch_date
  UNION ALL
  SELECT days.d, {_cols('b', MATCH_COLS)} FROM days JOIN b ON b.batch_date <= days.d
  WHERE b.fetch_date IS NULL)"""

DASHBOARD_HISTORY_SQL = f"""{_STATE_PER_DAY},
staged AS (
  SELECT d, match_id, status, matchended, city, venue_name, matchtype,
         CAST(datetimegmt + INTERVAL 330 MINUTE AS DATE) AS match_date
  FROM (SELECT *, row_number() OVER (PARTITION BY d, match_id ORDER BY {STAGING_ORDER}) AS rn
        FROM state) s WHERE rn = 1),
facts AS (
  SELECT d, city, venue_name, matchtype,
    coalesce(CASE
      WHEN lower(status) LIKE '%tie%' OR lower(status) LIKE '%draw%' THEN 'Match Tied'
      WHEN lower(status) LIKE '%no result%' OR lower(status) LIKE '%no-result%' THEN 'No Result'
      WHEN lower(status) LIKE '%abandoned%' THEN 'Abandoned'
      WHEN lower(status) LIKE '%won by%' OR lower(status) LIKE '%won the super over%' THEN 'Completed'
    END, CASE WHEN matchended THEN 'Completed'
              WHEN match_date < d AND NOT coalesce(matchended, false) THEN 'stale'
              ELSE 'Live' END) AS result_type
  FROM staged)
SELECT d AS batch_date, {STATUS_COUNTS},
  CAST(count(DISTINCT city) AS BIGINT) AS cities_ingested,
  CAST(count(DISTINCT venue_name) AS BIGINT) AS venues_registered,
  CAST(count(DISTINCT matchtype) AS BIGINT) AS match_formats
FROM facts GROUP BY d"""
