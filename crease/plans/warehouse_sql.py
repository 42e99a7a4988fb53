"""Reference SQL (DuckDB dialect) for the warehouse jobs, used by the tests.

Tables are views named after the warehouse tables.  The as_of day is the
jobs' default.  Staleness, ties and rounding are spelled out exactly as the
Spark jobs apply them.
"""

AS_OF = "DATE '2026-09-20'"

# Current row per match: greatest fetch_date (NULL greatest), ties broken by
# the remaining columns, each greatest first with NULL last.
STAGING_ORDER = (
    "fetch_date IS NULL DESC, fetch_date DESC, status DESC NULLS LAST, "
    "matchended DESC NULLS LAST, datetimegmt DESC NULLS LAST, match_date DESC NULLS LAST, "
    "team_1 DESC NULLS LAST, team_2 DESC NULLS LAST, match_name DESC NULLS LAST, "
    "matchtype DESC NULLS LAST, venue_name DESC NULLS LAST, city DESC NULLS LAST, "
    "matchstarted DESC NULLS LAST"
)

LOCAL_DATE = "CAST(datetimegmt + INTERVAL 330 MINUTE AS DATE)"
LOCAL_TIME = "strftime(datetimegmt + INTERVAL 330 MINUTE, '%H:%M')"


def staged_sql(source: str = "base_matches", partition: str = "match_id") -> str:
    """Staging over any relation with the match columns."""
    return f"""
SELECT match_id, team_1, team_2, match_name, matchtype, status,
       {LOCAL_DATE} AS match_date, {LOCAL_TIME} AS match_time,
       venue_name, city, matchstarted, matchended, fetch_date
FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {STAGING_ORDER}) AS rn
      FROM {source}) s
WHERE rn = 1"""


STAGED_MATCHES_SQL = staged_sql()

WINNER = """CASE
  WHEN lower(status) LIKE '% won by %' THEN trim(regexp_extract(status, '(?is)^(.*?) won by ', 1))
  WHEN lower(status) LIKE '% won the super over%'
   AND trim(regexp_extract(regexp_extract(status, '(?is)^(.*?) won the super over', 1), '([A-Za-z ]*)$', 1)) <> ''
  THEN trim(regexp_extract(regexp_extract(status, '(?is)^(.*?) won the super over', 1), '([A-Za-z ]*)$', 1))
END"""

TEXT_RESULT = """CASE
  WHEN lower(status) LIKE '%tie%' OR lower(status) LIKE '%draw%' THEN 'Match Tied'
  WHEN lower(status) LIKE '%no result%' OR lower(status) LIKE '%no-result%' THEN 'No Result'
  WHEN lower(status) LIKE '%abandoned%' THEN 'Abandoned'
  WHEN lower(status) LIKE '%won by%' OR lower(status) LIKE '%won the super over%' THEN 'Completed'
END"""

WIN_MARGIN = """CASE
  WHEN lower(status) LIKE '%won by%' THEN regexp_extract(status, '(?is)won by.*', 0)
  WHEN lower(status) LIKE '%won the super over%' THEN 'Won the Super Over'
END"""


def result_type_sql(as_of: str = AS_OF) -> str:
    return f"""coalesce({TEXT_RESULT},
  CASE WHEN matchended THEN 'Completed'
       WHEN match_date < {as_of} AND NOT coalesce(matchended, false) THEN '⚠️ LIVE STATUS OUTDATED'
       ELSE 'Live' END)"""


def facts_sql(staged: str = STAGED_MATCHES_SQL, as_of: str = AS_OF) -> str:
    return f"""
SELECT match_id, team_1, team_2, match_name, matchtype, status,
       {WINNER} AS winner, {result_type_sql(as_of)} AS result_type, {WIN_MARGIN} AS win_margin,
       match_date, match_time, venue_name, city, matchstarted, matchended, fetch_date
FROM ({staged}) st"""


MATCH_FACTS_SQL = facts_sql()

SCORE = "(CAST(runs AS VARCHAR) || '/' || CAST(wickets AS VARCHAR))"
RUN_RATE = ("CASE WHEN overs > 0 THEN ((runs * 2000 + CAST(round(overs * 10) AS BIGINT)) "
            "// (2 * CAST(round(overs * 10) AS BIGINT))) / 100.0 END")
INNINGS_LABEL = ("CASE innings_order WHEN 1 THEN '1st Innings' WHEN 2 THEN '2nd Innings' "
                 "WHEN 3 THEN '3rd Innings' WHEN 4 THEN '4th Innings' END")


def score_runs_sql(score: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({score}, '^[0-9]+', 0), '') AS INTEGER)"


def scored_sql(source: str = "base_scores") -> str:
    return f"""
SELECT match_id, innings_order, team_name, runs, wickets, overs,
       {INNINGS_LABEL} AS innings, {SCORE} AS score, {score_runs_sql(SCORE)} AS score_runs,
       {RUN_RATE} AS run_rate
FROM {source}"""


SCORED_INNINGS_SQL = scored_sql()


def innings_facts_sql(facts: str = MATCH_FACTS_SQL, scores: str = "base_scores") -> str:
    return f"""
SELECT f.match_id, f.match_name, f.matchtype, f.match_date, f.match_time, f.result_type,
       f.status, i.team_name, i.innings, i.score, i.overs, i.run_rate
FROM ({facts}) f JOIN ({scored_sql(scores)}) i ON f.match_id = i.match_id"""


INNINGS_FACTS_SQL = innings_facts_sql()


def match_board_sql(facts: str = MATCH_FACTS_SQL, scores: str = "base_scores") -> str:
    return f"""
WITH f AS ({facts}),
i AS (SELECT s.*, lower(trim(s.team_name)) AS k, lower(trim(f.team_1)) AS t1,
             lower(trim(f.team_2)) AS t2
      FROM ({scored_sql(scores)}) s JOIN f ON f.match_id = s.match_id),
a AS (SELECT match_id,
        max(CASE WHEN k = t1 THEN score END) AS team_1_score,
        max(CASE WHEN k = t1 THEN overs END) AS team_1_overs,
        max(CASE WHEN k = t1 THEN run_rate END) AS team_1_run_rate,
        max(CASE WHEN k = t2 THEN score END) AS team_2_score,
        max(CASE WHEN k = t2 THEN overs END) AS team_2_overs,
        max(CASE WHEN k = t2 THEN run_rate END) AS team_2_run_rate,
        coalesce(max(CASE WHEN innings_order = 4 THEN overs END),
                 max(CASE WHEN innings_order = 3 THEN overs END),
                 max(CASE WHEN innings_order = 2 THEN overs END),
                 max(CASE WHEN innings_order = 1 THEN overs END)) AS current_overs
      FROM i GROUP BY match_id)
SELECT f.*, a.team_1_score, a.team_1_overs, a.team_1_run_rate, a.team_2_score,
       a.team_2_overs, a.team_2_run_rate, a.current_overs
FROM f LEFT JOIN a ON f.match_id = a.match_id"""


MATCH_BOARD_SQL = match_board_sql()

# Known feed cities keyed by trimmed lower-cased name:
# (city, country, flag code, latitude, longitude, map x, map y).
CITY_VALUES = """
  ('london', 'England', 'gb', 51.5074, -0.1278, 120, 80),
  ('chelmsford', 'England', 'gb', 51.7356, 0.4685, 140, 90),
  ('bristol', 'England', 'gb', 51.4545, -2.5879, 115, 95),
  ('brighton', 'England', 'gb', 50.8225, -0.1372, 130, 95),
  ('leeds', 'England', 'gb', 53.8008, -1.5491, 125, 70),
  ('nottingham', 'England', 'gb', 52.9548, -1.1581, 135, 75),
  ('stockholm', 'Sweden', 'se', 59.3293, 18.0686, 160, 60),
  ('kerava', 'Finland', 'fi', 60.4034, 25.1018, 175, 55),
  ('hyderabad', 'India', 'in', 17.3850, 78.4867, 290, 150),
  ('bengaluru', 'India', 'in', 12.9716, 77.5946, 280, 170),
  ('hubli', 'India', 'in', 15.3647, 75.1240, 270, 165),
  ('puducherry', 'India', 'in', 11.9416, 79.8083, 285, 175),
  ('mumbai', 'India', 'in', 18.9750, 72.8258, 280, 160),
  ('galle', 'Sri Lanka', 'lk', 6.0535, 80.2210, 282, 190),
  ('north sound', 'Antigua', 'ag', 17.1189, -61.7617, 70, 135),
  ('kingston', 'Jamaica', 'jm', 17.9716, -76.7936, 60, 140),
  ('centurion', 'South Africa', 'za', -25.8640, 28.1953, 210, 220),
  ('melbourne', 'Australia', 'au', -37.8136, 144.9631, 420, 240)"""


def geo_sql(pairs: str) -> str:
    """Geo columns for a relation with venue_name and city."""
    return f"""
SELECT p.*, coalesce(c.country, 'Unknown') AS country, coalesce(c.flag_code, 'un') AS flag_code,
       CAST(coalesce(c.lat, 0.0) AS DOUBLE) AS latitude, CAST(coalesce(c.lon, 0.0) AS DOUBLE) AS longitude,
       CAST(CASE WHEN lower(trim(p.city)) = 'london' AND lower(p.venue_name) LIKE '%oval%' THEN 125
                 ELSE coalesce(c.x, 250) END AS INTEGER) AS map_x,
       CAST(CASE WHEN lower(trim(p.city)) = 'london' AND lower(p.venue_name) LIKE '%oval%' THEN 85
                 ELSE coalesce(c.y, 150) END AS INTEGER) AS map_y
FROM ({pairs}) p
LEFT JOIN (VALUES {CITY_VALUES}) c(city_key, country, flag_code, lat, lon, x, y)
  ON lower(trim(p.city)) = c.city_key"""


def venue_inn_sql(facts: str, scores: str) -> str:
    return f"""
SELECT f.venue_name, f.city, f.match_id, i.innings_order, i.team_name, i.score, i.score_runs, i.overs
FROM ({facts}) f JOIN ({scored_sql(scores)}) i ON f.match_id = i.match_id"""


def venue_records_sql(facts: str = MATCH_FACTS_SQL, scores: str = "base_scores") -> str:
    return f"""
SELECT venue_name, city, score AS highest_score, team_name AS highest_scorer_team,
       score_runs AS record_runs, overs
FROM (SELECT *, row_number() OVER (PARTITION BY venue_name, city
        ORDER BY score_runs DESC NULLS LAST, overs ASC NULLS LAST, team_name ASC NULLS LAST,
                 score ASC NULLS LAST) AS rn
      FROM ({venue_inn_sql(facts, scores)}) v WHERE score IS NOT NULL) r
WHERE rn = 1"""


def venue_averages_sql(facts: str = MATCH_FACTS_SQL, scores: str = "base_scores") -> str:
    return f"""
WITH f AS ({facts}),
i AS ({scored_sql(scores)}),
j AS (SELECT f.venue_name, f.city, f.match_id, i.innings_order, i.score_runs
      FROM f LEFT JOIN i ON f.match_id = i.match_id),
g AS (SELECT venue_name, city, count(DISTINCT match_id) AS matches_played,
        sum(CASE WHEN innings_order = 1 THEN score_runs END) AS s1,
        count(CASE WHEN innings_order = 1 THEN score_runs END) AS c1,
        sum(CASE WHEN innings_order = 2 THEN score_runs END) AS s2,
        count(CASE WHEN innings_order = 2 THEN score_runs END) AS c2
      FROM j GROUP BY venue_name, city)
SELECT venue_name, city, CAST(matches_played AS BIGINT) AS matches_played,
       CAST(CASE WHEN c1 > 0 THEN (2 * s1 + c1) // (2 * c1) END AS BIGINT) AS avg_innings_1_score,
       CAST(CASE WHEN c2 > 0 THEN (2 * s2 + c2) // (2 * c2) END AS BIGINT) AS avg_innings_2_score
FROM g"""


def venue_stats_sql(facts: str = MATCH_FACTS_SQL, scores: str = "base_scores") -> str:
    body = f"""
SELECT a.venue_name, a.city, a.matches_played,
       coalesce(a.avg_innings_1_score, 0) AS avg_innings_1_score,
       coalesce(a.avg_innings_2_score, 0) AS avg_innings_2_score,
       coalesce(r.highest_score, 'N/A') AS highest_score,
       coalesce(r.highest_scorer_team, 'N/A') AS highest_scorer_team
FROM ({venue_averages_sql(facts, scores)}) a
LEFT JOIN ({venue_records_sql(facts, scores)}) r ON a.venue_name = r.venue_name AND a.city = r.city"""
    return geo_sql(body)


VENUE_RECORDS_SQL = venue_records_sql()
VENUE_INNINGS_AVERAGES_SQL = venue_averages_sql()
VENUE_STATS_SQL = venue_stats_sql()

STATUS_COUNTS = """CAST(count(*) AS BIGINT) AS total_matches,
  CAST(count(*) FILTER (WHERE result_type = 'Live') AS BIGINT) AS live_matches,
  CAST(count(*) FILTER (WHERE result_type IN ('Completed', 'Match Tied')) AS BIGINT) AS completed_matches,
  CAST(count(*) FILTER (WHERE result_type = 'Abandoned') AS BIGINT) AS abandoned_matches,
  CAST(count(*) FILTER (WHERE result_type = 'No Result') AS BIGINT) AS no_result_matches"""


def dashboard_sql(facts: str = MATCH_FACTS_SQL) -> str:
    return f"""
SELECT {STATUS_COUNTS},
  CAST(count(DISTINCT city) AS BIGINT) AS cities_ingested,
  CAST(count(DISTINCT venue_name) AS BIGINT) AS venues_registered,
  CAST(count(DISTINCT matchtype) AS BIGINT) AS match_formats
FROM ({facts}) f"""


DASHBOARD_SUMMARY_SQL = dashboard_sql()

STAGING_QUALITY_REPORT_SQL = f"""
WITH s AS ({STAGED_MATCHES_SQL}),
r AS (
  SELECT 'unique' AS rule, 'match_id' AS column_name,
         (SELECT count(*) FROM (SELECT match_id FROM s WHERE match_id IS NOT NULL
                                GROUP BY match_id HAVING count(*) > 1) d) AS failures
  UNION ALL SELECT 'not_null', 'match_id', count(*) FILTER (WHERE match_id IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'team_1', count(*) FILTER (WHERE team_1 IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'team_2', count(*) FILTER (WHERE team_2 IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'match_date', count(*) FILTER (WHERE match_date IS NULL) FROM s)
SELECT rule, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r"""

STALE_MATCHES_SQL = f"""
SELECT match_id, match_name, status, match_date, matchended,
       CAST({AS_OF} - match_date AS INTEGER) AS days_behind
FROM ({MATCH_FACTS_SQL}) f WHERE result_type = '⚠️ LIVE STATUS OUTDATED'"""

STATUS_OUTCOMES_SQL = f"""
SELECT status, {WINNER} AS winner, {TEXT_RESULT} AS text_result, {WIN_MARGIN} AS win_margin,
       CAST(uses AS BIGINT) AS uses
FROM (SELECT status, count(*) AS uses
      FROM (SELECT status FROM base_matches UNION ALL SELECT status FROM match_batches) u
      WHERE status IS NOT NULL GROUP BY status) s"""

INNINGS_SCORES_SQL = f"""
SELECT match_id, innings_order, team_name, innings, score, score_runs, overs, run_rate
FROM ({SCORED_INNINGS_SQL}) s"""

VENUE_GEO_SQL = geo_sql("SELECT DISTINCT venue_name, city FROM base_matches")

WINS_BY_TEAM_SQL = f"""
SELECT winner, CAST(count(*) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE win_margin = 'Won the Super Over') AS BIGINT) AS super_over_wins,
  CAST(count(*) FILTER (WHERE result_type = 'Match Tied') AS BIGINT) AS tied_but_won
FROM ({MATCH_FACTS_SQL}) f WHERE winner IS NOT NULL GROUP BY winner"""

RESULTS_BY_FORMAT_SQL = f"""
SELECT matchtype, result_type, CAST(count(*) AS BIGINT) AS matches
FROM ({MATCH_FACTS_SQL}) f GROUP BY matchtype, result_type"""

COUNTRY_COVERAGE_SQL = f"""
SELECT country, max(flag_code) AS flag_code, CAST(count(*) AS BIGINT) AS venues,
       CAST(sum(matches_played) AS BIGINT) AS matches
FROM ({VENUE_STATS_SQL}) v GROUP BY country"""

RESCHEDULED_MATCHES_SQL = """
SELECT match_id, first_date, last_date, versions, has_undated,
       CASE WHEN NOT has_undated THEN last_date END AS kept_date
FROM (SELECT match_id, min(fetch_date) AS first_date, max(fetch_date) AS last_date,
             CAST(count(DISTINCT fetch_date) AS BIGINT) AS versions,
             bool_or(fetch_date IS NULL) AS has_undated
      FROM base_matches GROUP BY match_id) g
WHERE versions >= 2"""

ORPHAN_INNINGS_SQL = """
SELECT s.* FROM base_scores s
WHERE NOT EXISTS (SELECT 1 FROM base_matches m WHERE m.match_id = s.match_id)"""

SCORELESS_MATCHES_SQL = f"""
SELECT match_id, match_name, status, result_type FROM ({MATCH_FACTS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM base_scores s WHERE s.match_id = f.match_id)"""

UNMATCHED_INNINGS_LABELS_SQL = f"""
SELECT s.match_id, s.innings_order, s.team_name, m.team_1, m.team_2
FROM base_scores s JOIN ({STAGED_MATCHES_SQL}) m ON s.match_id = m.match_id
WHERE NOT coalesce(lower(trim(s.team_name)) = lower(trim(m.team_1)), false)
  AND NOT coalesce(lower(trim(s.team_name)) = lower(trim(m.team_2)), false)"""

TEAM_INNINGS_TOTALS_SQL = """
SELECT lower(trim(team_name)) AS team_key, CAST(count(*) AS BIGINT) AS innings,
       CAST(sum(runs) AS BIGINT) AS total_runs, CAST(sum(wickets) AS BIGINT) AS total_wickets,
       max(runs) AS best_runs
FROM base_scores GROUP BY lower(trim(team_name))"""

LOCAL_START_TIMES_SQL = f"""
SELECT match_id, datetimegmt, match_date, {LOCAL_DATE} AS local_date, {LOCAL_TIME} AS local_time,
       CAST({LOCAL_DATE} - match_date AS INTEGER) AS date_shift
FROM base_matches WHERE datetimegmt IS NOT NULL"""

STATUS_COUNTS_BY_DAY_SQL = f"""
SELECT match_date, {STATUS_COUNTS} FROM ({MATCH_FACTS_SQL}) f GROUP BY match_date"""

TEAM_STANDINGS_SQL = f"""
WITH f AS ({MATCH_FACTS_SQL}),
s AS (SELECT lower(trim(team_1)) AS team, lower(trim(team_2)) AS opponent, lower(trim(winner)) AS w,
             result_type FROM f
      UNION ALL
      SELECT lower(trim(team_2)), lower(trim(team_1)), lower(trim(winner)), result_type FROM f),
r AS (SELECT *, coalesce(w = team, false) AS won, coalesce(w = opponent, false) AS lost
      FROM s WHERE team IS NOT NULL)
SELECT team, CAST(count(*) AS BIGINT) AS played,
  CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won,
  CAST(count(*) FILTER (WHERE lost AND NOT won) AS BIGINT) AS lost,
  CAST(count(*) FILTER (WHERE result_type = 'Match Tied' AND NOT won AND NOT lost) AS BIGINT) AS tied,
  CAST(count(*) FILTER (WHERE result_type IN ('No Result', 'Abandoned')) AS BIGINT) AS no_result,
  CAST(count(*) FILTER (WHERE result_type IN ('Live', '⚠️ LIVE STATUS OUTDATED')) AS BIGINT) AS undecided,
  CAST(count(*) FILTER (WHERE result_type = 'Completed' AND NOT won AND NOT lost) AS BIGINT) AS unattributed
FROM r GROUP BY team"""

FORMAT_RUN_RATES_SQL = f"""
SELECT matchtype, innings, CAST(count(*) AS BIGINT) AS innings_rated,
       avg(run_rate) AS mean_run_rate, max(run_rate) AS best_run_rate
FROM ({INNINGS_FACTS_SQL}) i WHERE run_rate IS NOT NULL GROUP BY matchtype, innings"""
