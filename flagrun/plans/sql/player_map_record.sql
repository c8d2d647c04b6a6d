SELECT * FROM map_players_v
