SELECT c.player_key, c.player, c.games, c.minutes, r.skill
FROM career_v c LEFT JOIN rating_cache r ON r.player = c.player
