SELECT match_id, player, count(*) AS flaccids
FROM credits_v WHERE counter = 'flaccids' AND player IS NOT NULL
GROUP BY match_id, player
