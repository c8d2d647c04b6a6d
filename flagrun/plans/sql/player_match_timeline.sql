WITH acts AS (
  SELECT match_id, carrier AS player, side, n, 'carry' AS action, start_cs AS t_cs, hold_cs, end_kind
  FROM possessions_v
  UNION ALL
  SELECT match_id, end_player, side, n, 'return', end_cs, hold_cs, end_kind
  FROM possessions_v WHERE end_kind = 'return'
)
SELECT match_id, player,
       row_number() OVER (PARTITION BY match_id, player ORDER BY t_cs, action, side, n) AS position,
       action, t_cs, side, n, hold_cs, end_kind
FROM acts
