-- Games whose home row "for" figures differ from the away row "against" figures.
WITH rows AS (
  SELECT c.*, f.SF_5v5, f.SA_5v5, f.GF_5v5, f.GA_5v5
  FROM ({job:team_game_counts}
  ) c FULL JOIN ({job:team_game_5v5}
  ) f USING (game_id, side)
), h AS (SELECT * FROM rows WHERE side = 'home'), a AS (SELECT * FROM rows WHERE side = 'away'),
pairs AS (
  SELECT coalesce(h.game_id, a.game_id) AS game_id, h.side IS NOT NULL AND a.side IS NOT NULL AS both_sides,
    [h.GF IS NOT DISTINCT FROM a.GA, h.GA IS NOT DISTINCT FROM a.GF, h.SF IS NOT DISTINCT FROM a.SA,
     h.SA IS NOT DISTINCT FROM a.SF, h.BlkF IS NOT DISTINCT FROM a.BlkA, h.FOW IS NOT DISTINCT FROM a.FOL,
     h.SF_5v5 IS NOT DISTINCT FROM a.SA_5v5, h.GF_5v5 IS NOT DISTINCT FROM a.GA_5v5] AS eq
  FROM h FULL JOIN a ON h.game_id = a.game_id
)
SELECT game_id, CAST(CASE WHEN both_sides THEN len(list_filter(eq, lambda x: NOT x)) ELSE 8 END AS INTEGER) AS broken
FROM pairs
WHERE NOT both_sides OR len(list_filter(eq, lambda x: NOT x)) > 0
