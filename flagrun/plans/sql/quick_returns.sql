SELECT match_id, player, count(*) AS quick_returns
FROM credits_v WHERE counter = 'quick_returns' AND player IS NOT NULL
GROUP BY match_id, player
