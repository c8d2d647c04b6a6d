SELECT match_id, player, count(*) AS handoffs
FROM credits_v WHERE counter = 'handoffs' AND player IS NOT NULL
GROUP BY match_id, player
