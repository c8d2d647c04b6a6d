SELECT player_key, player, games, wins, losses, red_games, blue_games, win_pct, red_win_pct,
       blue_win_pct, minutes
FROM career_v
