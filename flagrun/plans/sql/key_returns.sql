SELECT match_id, player, count(*) AS key_returns
FROM credits_v WHERE counter = 'key_returns' AND player IS NOT NULL
GROUP BY match_id, player
