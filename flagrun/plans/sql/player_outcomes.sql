SELECT match_id, run_id, player, colour, minutes, captures, won, map_name FROM player_outcomes_v
