SELECT map_name, row_number() OVER (PARTITION BY map_name ORDER BY minutes DESC, player_key) AS position,
       player_key, minutes, games
FROM map_players_v
