SELECT r.match_id, r.slot, coalesce(a.new_name, r.player) AS player, a.player IS NOT NULL AS renamed
FROM roster r LEFT JOIN name_aliases a ON a.player = r.player
