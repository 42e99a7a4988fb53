"""Reference SQL (DuckDB dialect) for the feed's field profile, used by the tests."""

from crease.plans.feed_sql import VERDICTS_SQL

FEED_FIELD_PROFILE_SQL = f"""
WITH polls AS (SELECT batch_date, CAST(body AS JSON) AS o FROM ({VERDICTS_SQL}) v WHERE accepted),
matches AS (SELECT batch_date, e.value AS o FROM polls, json_each(o, '$.data') e
            WHERE json_type(o, '$.data') = 'ARRAY' AND json_type(e.value) = 'OBJECT'),
innings AS (SELECT batch_date, e.value AS o FROM matches, json_each(o, '$.score') e
            WHERE json_type(o, '$.score') = 'ARRAY' AND json_type(e.value) = 'OBJECT'),
objects AS (SELECT 'poll' AS level, * FROM polls UNION ALL SELECT 'match', * FROM matches
            UNION ALL SELECT 'innings', * FROM innings),
present AS (SELECT level, batch_date, k.key AS field,
                   CASE json_type(k.value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
            FROM objects, json_each(o) k),
absent AS (SELECT level, batch_date, field, 'absent' AS json_type
           FROM objects JOIN (SELECT DISTINCT level, field FROM present) f USING (level)
           WHERE NOT list_contains(json_keys(o), field))
SELECT level, field, json_type, count(*) AS objects, min(batch_date) AS first_day, max(batch_date) AS last_day
FROM (SELECT * FROM present UNION ALL SELECT * FROM absent) a GROUP BY ALL"""
