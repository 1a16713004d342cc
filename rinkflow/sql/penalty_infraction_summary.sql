-- Per game season and normalised infraction text: penalties, minutes, majors.
WITH {enriched},
n AS (
  SELECT game_season AS season, pm, penalty_type,
    lower(trim(regexp_replace(infraction_type, '\s+', ' ', 'g'))) AS inf
  FROM kept WHERE play_type = 'Penalty'
)
SELECT season, CASE WHEN inf IS NULL OR inf = '' THEN 'unknown' ELSE inf END AS infraction,
  count(*) AS penalties, CAST(sum(pm) AS BIGINT) AS minutes, count(*) FILTER (WHERE penalty_type = 'Major') AS majors
FROM n GROUP BY ALL
