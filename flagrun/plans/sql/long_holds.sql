SELECT match_id, player, count(*) AS long_holds
FROM credits_v WHERE counter = 'long_holds' AND player IS NOT NULL
GROUP BY match_id, player
