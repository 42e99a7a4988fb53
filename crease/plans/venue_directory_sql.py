"""Reference SQL (DuckDB dialect) for the venue directory, used by the tests."""

from crease.streaming.jobs_sql import STREAM_CLEAN_MATCHES_SQL

VENUE_DIRECTORY_SQL = f"""
WITH listed AS (SELECT match_id, venue_name, city FROM base_matches WHERE venue_name IS NOT NULL
                UNION SELECT match_id, venue_name, city FROM ({STREAM_CLEAN_MATCHES_SQL}) p WHERE venue_name IS NOT NULL),
named AS (SELECT *, lower(trim(venue_name, ' ')) AS v0, nullif(lower(trim(city, ' ')), '') AS c0 FROM listed),
known AS (SELECT DISTINCT c0 AS c FROM named WHERE c0 IS NOT NULL),
ends AS (SELECT v0, max_by(c, length(c)) AS c FROM (SELECT DISTINCT v0 FROM named WHERE c0 IS NULL) n
         JOIN known ON ends_with(v0, ', ' || c) GROUP BY v0),
towns AS (SELECT match_id, venue_name, city, named.v0, coalesce(c0, ends.c) AS c1 FROM named LEFT JOIN ends ON named.v0 = ends.v0),
cut AS (SELECT *, CASE WHEN ends_with(v0, ', ' || c1) THEN left(v0, length(v0) - length(c1) - 2) ELSE v0 END AS v FROM towns),
agreed AS (SELECT v, min(c1) AS c FROM cut GROUP BY v HAVING count(DISTINCT c1) = 1)
SELECT cut.v AS venue, coalesce(c1, agreed.c) AS city,
       count(DISTINCT {{'v': venue_name, 'c': city}}) AS spellings, count(DISTINCT match_id) AS matches
FROM cut LEFT JOIN agreed ON cut.v = agreed.v GROUP BY 1, 2"""
