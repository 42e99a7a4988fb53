"""Reference SQL (DuckDB dialect) for the versions of a match, used by the tests."""

from crease.plans.feed_sql import VERDICTS_SQL, match_rows_sql
from crease.streaming.jobs_sql import ACCEPTED_ELEMENTS_SQL

_STATE = ("team_1, team_2, match_name, matchtype, status, match_date, venue_name, city, "
          "datetimegmt, matchstarted, matchended, fetch_date")

MATCH_VERSIONS_SQL = f"""
WITH listings AS (
  SELECT r.*, v.polled_at, row({_STATE}) AS state
  FROM ({match_rows_sql(ACCEPTED_ELEMENTS_SQL)}) r JOIN ({VERDICTS_SQL}) v ON v.poll_id = r.poll_id
  QUALIFY row_number() OVER (PARTITION BY r.poll_id, match_id ORDER BY elem) = 1),
marked AS (
  SELECT *, row_number() OVER w AS n, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts,
         count(*) OVER (PARTITION BY match_id) AS total
  FROM listings WINDOW w AS (PARTITION BY match_id ORDER BY polled_at, poll_id))
SELECT match_id, poll_id, polled_at AS valid_from, lead(polled_at) OVER w AS valid_to,
       coalesce(lead(n) OVER w, total + 1) - n AS listings, {_STATE}
FROM marked WHERE starts WINDOW w AS (PARTITION BY match_id ORDER BY polled_at, poll_id)"""
