"""Reference SQL (DuckDB dialect) for the streaming jobs, used by the tests.

A stream's final table equals a batch computation over every poll.
"""

from crease.plans.feed_sql import VERDICTS_SQL, innings_rows_sql, match_rows_sql
from crease.plans.loads_sql import MATCH_COLS, SCORE_COLS, merge_sql
from crease.plans.warehouse_sql import LOCAL_DATE, dashboard_sql, facts_sql, result_type_sql, staged_sql

ACCEPTED_ELEMENTS_SQL = f"""
SELECT p.batch_date, p.poll_id, CAST(e.key AS INTEGER) AS elem, e.value AS m
FROM ({VERDICTS_SQL}) p, json_each(p.body, '$.data') e
WHERE p.accepted AND json_type(p.body, '$.data') = 'ARRAY' AND e.value->>'$.id' IS NOT NULL"""

STREAM_CLEAN_MATCHES_SQL = f"""
SELECT poll_id, batch_date, {', '.join(MATCH_COLS)} FROM ({match_rows_sql(ACCEPTED_ELEMENTS_SQL)}) r"""


def _per_poll_merge(target: str, rows: str, cols: list[str], keys: list[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    latest = f"""
SELECT {', '.join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY poll_id DESC) AS rn
  FROM (SELECT DISTINCT poll_id, {', '.join(cols)} FROM ({rows}) r) d WHERE {present}) x WHERE rn = 1"""
    undated = (f"SELECT {', '.join(cols)} FROM (SELECT DISTINCT poll_id, {', '.join(cols)} "
               f"FROM ({rows}) r) d WHERE NOT ({present})")
    return f"{merge_sql(target, latest, cols, keys)}\nUNION ALL\n{undated}"


STREAM_UPSERT_MATCHES_SQL = _per_poll_merge(
    "base_matches", match_rows_sql(ACCEPTED_ELEMENTS_SQL), MATCH_COLS, ["match_id", "fetch_date"])

STREAM_UPSERT_SCORES_SQL = _per_poll_merge(
    "base_scores", innings_rows_sql(ACCEPTED_ELEMENTS_SQL, "poll_id, match_id"), SCORE_COLS,
    ["match_id", "innings_order"])

STREAM_DASHBOARD_SQL = dashboard_sql(facts_sql(staged_sql(f"({STREAM_UPSERT_MATCHES_SQL})")))

POLLS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', polled_at) AS window_start,
       date_trunc('hour', polled_at) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS polls, CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS rejected
FROM ({VERDICTS_SQL}) v GROUP BY 1, 2"""

LIVE_MATCH_EVENTS_SQL = f"""
WITH listings AS (
  SELECT p.poll_id, p.polled_at, m->>'$.id' AS match_id, m->>'$.status' AS status,
         CASE WHEN m->>'$.matchStarted' = 'true' THEN 1 ELSE 0 END AS started,
         CASE WHEN m->>'$.matchEnded' = 'true' THEN 1 ELSE 0 END AS ended,
         CASE WHEN json_type(m, '$.score') = 'ARRAY' THEN json_array_length(m, '$.score') ELSE 0 END AS innings,
         coalesce(w.wickets, 0) AS wickets
  FROM ({ACCEPTED_ELEMENTS_SQL}
        QUALIFY row_number() OVER (PARTITION BY p.poll_id, e.value->>'$.id' ORDER BY CAST(e.key AS INTEGER)) = 1) a
  JOIN feed_polls p ON p.poll_id = a.poll_id
  LEFT JOIN (SELECT poll_id, elem, sum(wickets) AS wickets
             FROM ({innings_rows_sql(ACCEPTED_ELEMENTS_SQL, "poll_id, match_id")}) i
             GROUP BY poll_id, elem) w ON w.poll_id = a.poll_id AND w.elem = a.elem),
numbers AS (UNPIVOT listings ON started, ended, innings, wickets INTO NAME event VALUE reached)
SELECT match_id, poll_id, event, polled_at,
       CASE WHEN event IN ('innings', 'wickets') THEN CAST(reached AS BIGINT) END AS value, status
FROM (SELECT *, max(reached) OVER (PARTITION BY match_id, event ORDER BY poll_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM numbers) n
WHERE reached > coalesce(best, 0)"""

DASHBOARD_BY_POLL_SQL = f"""
WITH polls AS (SELECT poll_id, polled_at, max(batch_date) OVER (ORDER BY poll_id) AS as_of FROM ({VERDICTS_SQL}) v WHERE accepted),
rows AS ({match_rows_sql(ACCEPTED_ELEMENTS_SQL)}),
current AS (
  SELECT p.poll_id AS at, p.as_of, r.* EXCLUDE (match_date), {LOCAL_DATE} AS match_date
  FROM polls p JOIN rows r ON r.poll_id <= p.poll_id
  QUALIFY row_number() OVER (PARTITION BY p.poll_id, match_id
                             ORDER BY fetch_date IS NULL DESC, fetch_date DESC, r.poll_id DESC, elem) = 1),
facts AS (SELECT *, {result_type_sql("as_of")} AS result_type FROM current)
SELECT p.poll_id, p.polled_at, p.as_of, count(match_id) AS total_matches,
  count(*) FILTER (WHERE result_type = 'Live') AS live_matches,
  count(*) FILTER (WHERE result_type IN ('Completed', 'Match Tied')) AS completed_matches,
  count(*) FILTER (WHERE result_type = 'Abandoned') AS abandoned_matches,
  count(*) FILTER (WHERE result_type = 'No Result') AS no_result_matches,
  count(DISTINCT city) AS cities_ingested, count(DISTINCT venue_name) AS venues_registered,
  count(DISTINCT matchtype) AS match_formats
FROM polls p LEFT JOIN facts f ON f.at = p.poll_id GROUP BY ALL"""
