-- Per game: rows, distinct messages, distinct parsed plays, unparsed messages, resend ratio.
WITH p0 AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM play_feed
), p AS (
  SELECT * REPLACE (CASE WHEN ok THEN payload END AS payload) FROM p0
)
SELECT game_id, count(*) AS rows, count(DISTINCT msg_id) AS messages,
  count(DISTINCT json_extract_string(payload, '$.play_index')) FILTER (WHERE ok) AS plays,
  count(DISTINCT msg_id) FILTER (WHERE NOT ok) AS unparsed,
  CASE WHEN count(DISTINCT json_extract_string(payload, '$.play_index')) FILTER (WHERE ok) = 0 THEN NULL
       ELSE count(DISTINCT msg_id) / count(DISTINCT json_extract_string(payload, '$.play_index')) FILTER (WHERE ok) END AS resend_ratio
FROM p GROUP BY game_id
