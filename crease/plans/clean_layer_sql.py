"""Reference SQL (DuckDB dialect) for the clean-layer jobs, used by the tests.

The day parameter is the jobs' default day.
"""

from crease.plans.warehouse_sql import (LOCAL_DATE, STAGING_ORDER, facts_sql, match_board_sql,
                                        result_type_sql, staged_sql)

DAY = "DATE '2026-06-15'"
MATCH_COLS = ("match_id, team_1, team_2, match_name, matchtype, status, match_date, venue_name, "
              "city, datetimegmt, matchstarted, matchended, fetch_date")

DEDUPE_MATCH_BATCHES_SQL = f"""
SELECT {MATCH_COLS}, batch_date, CAST(count(*) AS BIGINT) AS copies
FROM match_batches GROUP BY ALL"""

BATCH_KEY_CONFLICTS_SQL = """
SELECT batch_date, match_id, fetch_date, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT DISTINCT * FROM match_batches WHERE fetch_date IS NOT NULL) d
GROUP BY batch_date, match_id, fetch_date HAVING count(*) > 1"""

CONFORM_BATCH_SQL = f"""
SELECT {MATCH_COLS},
  coalesce(length(match_id) <= 100, true) AND coalesce(length(team_1) <= 100, true)
  AND coalesce(length(team_2) <= 100, true) AND coalesce(length(match_name) <= 255, true)
  AND coalesce(length(matchtype) <= 50, true) AND coalesce(length(status) <= 255, true)
  AND coalesce(length(venue_name) <= 255, true) AND coalesce(length(city) <= 100, true) AS ok
FROM match_batches WHERE batch_date = {DAY}"""

SCAN_CLEAN_DAY_SQL = f"""
SELECT {', '.join('m.' + c.strip() for c in MATCH_COLS.split(','))},
       CAST(coalesce(c.n, 0) AS BIGINT) AS innings_count
FROM match_batches m
LEFT JOIN (SELECT match_id, count(*) AS n FROM score_batches WHERE batch_date = {DAY}
           GROUP BY match_id) c ON m.match_id = c.match_id
WHERE m.batch_date = {DAY}"""

RENUMBER_INNINGS_SQL = """
SELECT batch_date, match_id, innings_order, team_name,
       CAST(row_number() OVER (PARTITION BY batch_date, match_id
                               ORDER BY team_name ASC NULLS FIRST, innings_order) AS INTEGER) AS new_order,
       row_number() OVER (PARTITION BY batch_date, match_id
                          ORDER BY team_name ASC NULLS FIRST, innings_order) <> innings_order AS changed
FROM score_batches"""

STATUS_CHANGES_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id, batch_date
                                                      ORDER BY {STAGING_ORDER}) AS rn
                         FROM (SELECT DISTINCT * FROM match_batches) x) y WHERE rn = 1),
l AS (SELECT match_id, batch_date, status, matchended,
             lag(status) OVER (PARTITION BY match_id ORDER BY batch_date) AS previous_status,
             lag(batch_date) OVER (PARTITION BY match_id ORDER BY batch_date) IS NULL AS first_day
      FROM d)
SELECT match_id, batch_date, status, previous_status, matchended FROM l
WHERE first_day OR status IS DISTINCT FROM previous_status"""

DAILY_RESULT_MIX_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_date, match_id
                                                      ORDER BY {STAGING_ORDER}) AS rn
                         FROM (SELECT DISTINCT * FROM match_batches) x) y WHERE rn = 1),
s AS (SELECT batch_date, status, matchended, {LOCAL_DATE} AS match_date FROM d)
SELECT batch_date, {result_type_sql('batch_date')} AS result_type, CAST(count(*) AS BIGINT) AS matches
FROM s GROUP BY ALL"""

_DAY_MATCHES = f"(SELECT DISTINCT {MATCH_COLS} FROM match_batches WHERE batch_date = {DAY})"
_DAY_SCORES = ("(SELECT match_id, innings_order, team_name, runs, wickets, overs "
               f"FROM score_batches WHERE batch_date = {DAY})")
DAY_SCOREBOARD_SQL = match_board_sql(facts_sql(staged_sql(_DAY_MATCHES), DAY), _DAY_SCORES)

HOT_KEY_REPORT_SQL = """
WITH p AS (
  SELECT 'match_batches.match_id' AS column_name, CAST(match_id AS VARCHAR) AS value FROM match_batches
  UNION ALL SELECT 'match_batches.city', city FROM match_batches
  UNION ALL SELECT 'match_batches.team_1', team_1 FROM match_batches
  UNION ALL SELECT 'score_batches.match_id', match_id FROM score_batches
  UNION ALL SELECT 'score_batches.team_name', team_name FROM score_batches),
c AS (SELECT column_name, value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM c),
totals AS (SELECT 'match_batches' AS tbl, count(*) AS rows FROM match_batches
           UNION ALL SELECT 'score_batches', count(*) FROM score_batches)
SELECT column_name, value AS top_value, CAST(n AS BIGINT) AS top_rows,
       n / totals.rows AS share
FROM t JOIN totals ON split_part(column_name, '.', 1) = totals.tbl WHERE rn = 1"""

MATCH_LISTING_SPANS_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id, batch_date
                                                      ORDER BY {STAGING_ORDER}) AS rn
                         FROM (SELECT DISTINCT * FROM match_batches) x) y WHERE rn = 1),
s AS (SELECT match_id, batch_date, status,
             row_number() OVER (PARTITION BY match_id ORDER BY batch_date DESC) AS rn,
             min(batch_date) OVER (PARTITION BY match_id) AS first_listed,
             count(*) OVER (PARTITION BY match_id) AS days_listed,
             min(CASE WHEN matchended THEN batch_date END) OVER (PARTITION BY match_id) AS first_ended
      FROM d)
SELECT match_id, first_listed, batch_date AS last_listed, CAST(days_listed AS BIGINT) AS days_listed,
       first_ended, status AS last_status
FROM s WHERE rn = 1"""
