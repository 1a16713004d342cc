-- Player names of the 17 id columns from the same document's roster (first match).
WITH {enriched}
SELECT game_id, source_pos, name1 AS event_player_1, name2 AS event_player_2, name3 AS event_player_3,
  home_goalie, away_goalie,
  plus_names[1] AS plus_player_1, plus_names[2] AS plus_player_2, plus_names[3] AS plus_player_3,
  plus_names[4] AS plus_player_4, plus_names[5] AS plus_player_5, plus_names[6] AS plus_player_6,
  minus_names[1] AS minus_player_1, minus_names[2] AS minus_player_2, minus_names[3] AS minus_player_3,
  minus_names[4] AS minus_player_4, minus_names[5] AS minus_player_5, minus_names[6] AS minus_player_6
FROM enriched
