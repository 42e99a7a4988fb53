"""Reference SQL (DuckDB dialect) of the audits."""

from crease.plans.warehouse_sql import INNINGS_FACTS_SQL, MATCH_FACTS_SQL
from crease.schemas import MATCH_COLUMNS, MATCH_LENGTH_LIMITS, SCORE_COLUMNS, SCORE_LENGTH_LIMITS


def too_long_sql(name: str, table: str, limits: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, batch_date, match_id, '{c}' AS column_name, count(*) AS rejected_rows, "
        f"CAST(max(length({c})) AS INTEGER) AS longest FROM {table} WHERE length({c}) > {n} GROUP BY batch_date, match_id"
        for c, n in limits.items())


LOAD_CLEAN_LAYER_SQL = (too_long_sql("matches", "match_batches", MATCH_LENGTH_LIMITS) + " UNION ALL "
                        + too_long_sql("innings", "score_batches", SCORE_LENGTH_LIMITS))

INNINGS_ORDER_DRIFT_SQL = """
WITH ranked AS (
  SELECT match_id, batch_date, team_name, innings_order,
         row_number() OVER (PARTITION BY match_id, batch_date, team_name ORDER BY innings_order) AS occurrence
  FROM score_batches),
days AS (
  SELECT match_id, batch_date, lag(batch_date) OVER (PARTITION BY match_id ORDER BY batch_date) AS previous_date
  FROM (SELECT DISTINCT match_id, batch_date FROM ranked)),
paired AS (
  SELECT t.*, d.previous_date, p.innings_order AS previous_order
  FROM ranked t JOIN days d ON t.match_id = d.match_id AND t.batch_date = d.batch_date AND d.previous_date IS NOT NULL
  LEFT JOIN ranked p ON p.match_id = t.match_id AND p.batch_date = d.previous_date
       AND p.team_name IS NOT DISTINCT FROM t.team_name AND p.occurrence = t.occurrence)
SELECT batch_date, match_id, innings_order, team_name, previous_date, previous_order, new_before FROM (
  SELECT x.*, (SELECT count(*) FROM paired n WHERE n.match_id = x.match_id AND n.batch_date = x.batch_date
               AND n.innings_order < x.innings_order AND n.previous_order IS NULL) AS new_before
  FROM paired x)
WHERE innings_order <> previous_order AND new_before > 0
"""


def unmerged_sql(name: str, batches: str, table: str, columns: list[str], key: str) -> str:
    equal = " AND ".join(f"b.{c} IS NOT DISTINCT FROM w.{c}" for c in columns)
    fetch_date, order = ("k.fetch_date", "CAST(NULL AS INTEGER)") if key == "fetch_date" else (
        "CAST(NULL AS DATE)", "k.innings_order")
    return f"""
SELECT '{name}' AS table_name, k.match_id, {fetch_date} AS fetch_date, {order} AS innings_order,
       CASE WHEN EXISTS (SELECT 1 FROM {table} w WHERE w.match_id = k.match_id AND w.{key} = k.{key})
            THEN 'outdated' ELSE 'missing' END AS finding, k.last_day
FROM (SELECT match_id, {key}, max(batch_date) AS last_day FROM {batches}
      WHERE match_id IS NOT NULL AND {key} IS NOT NULL GROUP BY ALL) k
WHERE NOT EXISTS (
  SELECT 1 FROM {batches} b JOIN {table} w ON {equal}
  WHERE b.match_id = k.match_id AND b.{key} = k.{key} AND b.batch_date = k.last_day)"""


RECONCILE_WAREHOUSE_SQL = (
    unmerged_sql("matches", "match_batches", "base_matches", MATCH_COLUMNS, "fetch_date") + " UNION ALL "
    + unmerged_sql("innings", "score_batches", "base_scores", SCORE_COLUMNS, "innings_order"))

VENUE_FORM_SQL = f"""
WITH innings AS (
  SELECT match_id, innings, TRY_CAST(regexp_extract(score, '^[0-9]+') AS BIGINT) AS runs
  FROM ({INNINGS_FACTS_SQL}) i WHERE score IS NOT NULL AND innings IN ('1st Innings', '2nd Innings')),
played AS (
  SELECT f.match_id, f.venue_name, f.city, f.match_date, f.match_time,
         sum(runs) FILTER (innings = '1st Innings') AS r1, count(runs) FILTER (innings = '1st Innings') AS n1,
         sum(runs) FILTER (innings = '2nd Innings') AS r2, count(runs) FILTER (innings = '2nd Innings') AS n2
  FROM ({MATCH_FACTS_SQL}) f JOIN innings USING (match_id) WHERE f.match_date IS NOT NULL GROUP BY ALL)
SELECT match_id, venue_name, city, match_date, match_time, count(*) OVER w AS matches_in_window,
       CAST(round(sum(r1) OVER w / nullif(sum(n1) OVER w, 0)) AS BIGINT) AS avg_innings_1_score,
       CAST(round(sum(r2) OVER w / nullif(sum(n2) OVER w, 0)) AS BIGINT) AS avg_innings_2_score
FROM played WINDOW w AS (PARTITION BY venue_name, city ORDER BY match_date, match_time, match_id
                         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
