SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY t_cs,
         CASE kind WHEN 'capture' THEN 0 WHEN 'drop' THEN 1 WHEN 'grab' THEN 2 ELSE 3 END,
         seq, player) AS position,
       seq, t_cs, kind, player
FROM flag_events_v WHERE t_cs IS NOT NULL
