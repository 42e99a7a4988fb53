"""Reference SQL (DuckDB dialect) for the feed jobs, used by the tests."""

VERDICTS_SQL = r"""
SELECT poll_id, polled_at, body, CAST(polled_at + INTERVAL 330 MINUTE AS DATE) AS batch_date,
  coalesce(obj AND NOT coalesce(status_failed, false) AND NOT has_error, false) AS accepted,
  CASE WHEN NOT coalesce(obj AND NOT coalesce(status_failed, false) AND NOT has_error, false)
       THEN coalesce(reason_text, error_text, 'Unknown feed error') END AS reason
FROM (
  SELECT *,
    CASE WHEN obj THEN json_type(body, '$.status') = 'VARCHAR' AND body->>'$.status' = 'failure' END
      AS status_failed,
    CASE WHEN obj THEN json_exists(body, '$.error') END AS has_error,
    CASE WHEN obj AND json_type(body, '$.reason') = 'VARCHAR' THEN nullif(body->>'$.reason', '') END
      AS reason_text,
    CASE WHEN obj AND json_type(body, '$.error') = 'VARCHAR' THEN nullif(body->>'$.error', '') END
      AS error_text
  FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                           AND regexp_matches(body, '\}\s*$'), false) AS obj
        FROM feed_polls) a) b"""

LAND_POLLS_SQL = f"""
SELECT batch_date, poll_id, polled_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY polled_at DESC, poll_id DESC) AS rn
      FROM ({VERDICTS_SQL}) v WHERE accepted) w
WHERE rn = 1"""

REJECTED_POLLS_SQL = f"""
SELECT poll_id, polled_at, reason FROM ({VERDICTS_SQL}) v WHERE NOT accepted"""

ELEMENTS_SQL = f"""
SELECT l.batch_date, l.poll_id, CAST(e.key AS INTEGER) AS elem, e.value AS m
FROM ({LAND_POLLS_SQL}) l, json_each(l.body, '$.data') e
WHERE json_type(l.body, '$.data') = 'ARRAY' AND e.value->>'$.id' IS NOT NULL"""

_ISO_DT = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$'"
_ISO_D = r"'^\d{4}-\d{2}-\d{2}$'"


def _bool(path: str) -> str:
    return f"CASE WHEN json_type(m, '{path}') = 'BOOLEAN' THEN CAST(m->>'{path}' AS BOOLEAN) END"


def _start(elements: str = "m") -> str:
    t = f"({elements}->>'$.dateTimeGMT')"
    return f"CASE WHEN regexp_matches({t}, {_ISO_DT}) THEN TRY_CAST({t} AS TIMESTAMP) END"


def match_rows_sql(elements: str) -> str:
    d = "(m->>'$.date')"
    return f"""
SELECT batch_date, poll_id, elem, m->>'$.id' AS match_id, m->>'$.teams[0]' AS team_1,
       m->>'$.teams[1]' AS team_2, m->>'$.name' AS match_name, m->>'$.matchType' AS matchtype,
       m->>'$.status' AS status,
       CASE WHEN regexp_matches({d}, {_ISO_D}) THEN TRY_CAST({d} AS DATE) END AS match_date,
       m->>'$.venue' AS venue_name, m->>'$.city' AS city, {_start()} AS datetimegmt,
       {_bool('$.matchStarted')} AS matchstarted, {_bool('$.matchEnded')} AS matchended,
       CAST({_start()} AS DATE) AS fetch_date
FROM ({elements}) e"""


CLEAN_MATCHES_SQL = f"""
SELECT match_id, team_1, team_2, match_name, matchtype, status, match_date, venue_name, city,
       datetimegmt, matchstarted, matchended, fetch_date, batch_date
FROM ({match_rows_sql(ELEMENTS_SQL)}) r"""


def _int(path: str) -> str:
    d = f"TRY_CAST(s->>'{path}' AS DOUBLE)"
    ok = f"json_type(s, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')"
    return (f"CASE WHEN {ok} AND {d} = floor({d}) AND abs({d}) <= 2147483647 "
            f"THEN CAST({d} AS INTEGER) END")


def _double(path: str) -> str:
    ok = f"json_type(s, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')"
    return f"CASE WHEN {ok} AND NOT isnan(TRY_CAST(s->>'{path}' AS DOUBLE)) THEN TRY_CAST(s->>'{path}' AS DOUBLE) END"


def innings_rows_sql(elements: str, partition: str) -> str:
    return f"""
SELECT batch_date, poll_id, elem, match_id,
       CAST(row_number() OVER (PARTITION BY {partition}
                               ORDER BY team_name ASC NULLS FIRST, elem, pos) AS INTEGER) AS innings_order,
       team_name, runs, wickets, overs
FROM (SELECT e.batch_date, e.poll_id, e.elem, e.m->>'$.id' AS match_id, CAST(x.key AS INTEGER) AS pos,
             x.value->>'$.inning' AS team_name,
             {_int('$.r').replace('s->>', 'x.value->>').replace("json_type(s,", "json_type(x.value,")} AS runs,
             {_int('$.w').replace('s->>', 'x.value->>').replace("json_type(s,", "json_type(x.value,")} AS wickets,
             {_double('$.o').replace('s->>', 'x.value->>').replace("json_type(s,", "json_type(x.value,")} AS overs
      FROM ({elements}) e, json_each(e.m, '$.score') x
      WHERE json_type(e.m, '$.score') = 'ARRAY') i"""


CLEAN_SCORES_SQL = f"""
SELECT batch_date, match_id, innings_order, team_name, runs, wickets, overs
FROM ({innings_rows_sql(ELEMENTS_SQL, 'batch_date, match_id')}) r"""

FEED_DAILY_HEALTH_SQL = f"""
WITH v AS ({VERDICTS_SQL}),
late AS (SELECT poll_id, coalesce(polled_at < max(polled_at) OVER (ORDER BY poll_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM feed_polls),
l AS ({LAND_POLLS_SQL}),
d AS (SELECT v.batch_date, count(*) AS polls, count(*) FILTER (WHERE accepted) AS accepted,
             count(*) FILTER (WHERE NOT accepted) AS rejected, count(DISTINCT body) AS distinct_bodies,
             count(*) FILTER (WHERE late.late) AS late_polls
      FROM v JOIN late ON v.poll_id = late.poll_id GROUP BY v.batch_date)
SELECT d.batch_date, CAST(polls AS BIGINT) AS polls, CAST(d.accepted AS BIGINT) AS accepted,
       CAST(rejected AS BIGINT) AS rejected, CAST(distinct_bodies AS BIGINT) AS distinct_bodies,
       CAST(late_polls AS BIGINT) AS late_polls,
       CAST(CASE WHEN json_type(l.body, '$.data') = 'ARRAY' THEN json_array_length(l.body, '$.data') END
            AS BIGINT) AS landed_matches
FROM d LEFT JOIN l ON d.batch_date = l.batch_date"""

POLL_GAPS_SQL = f"""
WITH a AS (SELECT poll_id, polled_at FROM ({VERDICTS_SQL}) v WHERE accepted),
p AS (SELECT lag(polled_at) OVER (ORDER BY polled_at, poll_id) AS gap_start, polled_at AS gap_end FROM a)
SELECT gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND gap_end > gap_start + INTERVAL 60 MINUTE"""

DUPLICATE_POLL_BODIES_SQL = """
SELECT poll_id, polled_at, first_poll_id, copies_before
FROM (SELECT poll_id, polled_at, min(poll_id) OVER (PARTITION BY body) AS first_poll_id,
             CAST(row_number() OVER (PARTITION BY body ORDER BY poll_id) - 1 AS BIGINT) AS copies_before
      FROM feed_polls WHERE body IS NOT NULL) d
WHERE copies_before > 0"""
