SELECT match_id, player, count(*) AS returns_in_base
FROM credits_v WHERE counter = 'returns_in_base' AND player IS NOT NULL
GROUP BY match_id, player
