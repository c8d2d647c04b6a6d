SELECT row_number() OVER (ORDER BY minutes DESC, player_key) AS position, player_key, player,
       minutes, games
FROM career_v
