"""Reference SQL (DuckDB dialect) for scorecards and net run rates, used by the tests."""

from crease.plans.warehouse_sql import MATCH_FACTS_SQL, STAGED_MATCHES_SQL


def _placed(matches: str) -> str:
    return f"""
WITH rows AS (
  SELECT m.match_id, m.matchtype, m.team_1, m.team_2, s.* EXCLUDE (match_id),
         nullif(lower(trim(team_1)), '') AS k1, nullif(lower(trim(team_2)), '') AS k2,
         nullif(lower(trim(team_name)), '') AS label
  FROM ({matches}) m JOIN base_scores s ON s.match_id = m.match_id
  QUALIFY row_number() OVER (PARTITION BY m.match_id, label, runs, wickets, overs
                             ORDER BY innings_order NULLS FIRST, team_name NULLS FIRST) = 1),
fits AS (
  SELECT *, k1 IS DISTINCT FROM k2 AND coalesce(starts_with(label || ' ', k1 || ' '), false) AS fits1,
         k1 IS DISTINCT FROM k2 AND coalesce(starts_with(label || ' ', k2 || ' '), false) AS fits2 FROM rows),
sides AS (
  SELECT *, CASE WHEN fits1 AND fits2 THEN CASE WHEN length(k1) > length(k2) THEN 1 ELSE 2 END
                 WHEN fits1 THEN 1 WHEN fits2 THEN 2 END AS side FROM fits)
SELECT *, CASE WHEN side IS NOT NULL THEN CAST(row_number() OVER (
            PARTITION BY match_id, side ORDER BY innings_order NULLS FIRST, team_name NULLS FIRST) AS INTEGER)
          END AS team_innings FROM sides"""


SCORECARDS_SQL = f"""
SELECT match_id, innings_order, CASE side WHEN 1 THEN team_1 WHEN 2 THEN team_2 END AS team,
       team_innings, team_name, runs, wickets, overs
FROM ({_placed(STAGED_MATCHES_SQL)}) p"""

NET_RUN_RATES_SQL = f"""
WITH firsts AS (
  SELECT match_id, lower(trim(matchtype)) AS matchtype, side, runs,
         lower(trim(CASE side WHEN 1 THEN team_1 ELSE team_2 END)) AS team,
         CASE WHEN wickets < 10 THEN CAST(floor(overs) * 6 + round((overs - floor(overs)) * 10) AS BIGINT)
              ELSE CASE lower(trim(matchtype)) WHEN 't10' THEN 60 WHEN 't20' THEN 120 ELSE 300 END END AS balls
  FROM ({_placed(f'''SELECT * FROM ({MATCH_FACTS_SQL}) f
                     WHERE matchended AND result_type NOT IN ('Abandoned', 'No Result')
                       AND lower(trim(matchtype)) IN ('t10', 't20', 'odi')''')}) p
  WHERE team_innings = 1 AND runs IS NOT NULL AND wickets IS NOT NULL AND overs IS NOT NULL),
totals AS (
  SELECT a.team, a.matchtype, count(*) AS matches, sum(a.runs) AS runs_for, sum(a.balls) AS balls_faced,
         sum(b.runs) AS runs_against, sum(b.balls) AS balls_bowled
  FROM firsts a JOIN firsts b ON a.match_id = b.match_id AND a.side <> b.side GROUP BY ALL)
SELECT *, CASE WHEN balls_faced * balls_bowled > 0
               THEN 6.0 * CAST(runs_for * balls_bowled - runs_against * balls_faced AS DOUBLE)
                    / CAST(balls_faced * balls_bowled AS DOUBLE) END AS net_run_rate
FROM totals"""
