SELECT m.map_id, coalesce(max(m.map_name), 'Unknown Map') AS map_name,
       regexp_replace(lower(regexp_replace(p.carrier, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g')), '(\p{L})σ($|[^\p{L}])', '\1ς\2', 'g') AS player_key,
       count(*) AS possessions, count(*) FILTER (WHERE p.end_kind = 'capture') AS captures,
       avg(p.hold_cs) / 100 AS mean_hold_s,
       count(*) FILTER (WHERE p.end_kind = 'capture') / count(*) AS capture_rate
FROM possessions_v p JOIN eligible_matches m USING (match_id)
GROUP BY m.map_id, 3
