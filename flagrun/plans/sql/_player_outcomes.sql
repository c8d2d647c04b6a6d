-- helper view: rows of valid matches marked won or lost; the player key is
-- stripped and lower-cased with a word-final sigma written as final sigma
SELECT c.*, c.team_key AS colour, c.team_key = m.winner AS won, m.map_name AS match_map,
       regexp_replace(lower(regexp_replace(c.player, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g')), '(\p{L})σ($|[^\p{L}])', '\1ς\2', 'g') AS player_key
FROM clean_history_v c JOIN match_results_v m USING (match_id)
