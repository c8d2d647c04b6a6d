WITH joined AS (
  SELECT r.match_id, count(DISTINCT r.slot) AS player_rows
  FROM roster r JOIN player_teams_v t USING (match_id, player) GROUP BY r.match_id
),
judged AS (
  SELECT g.match_id, f.reason,
         CASE WHEN g.match_id NOT IN (SELECT match_id FROM eligible_matches) THEN 'skipped'
              WHEN g.match_id IN (SELECT match_id FROM history_rows WHERE match_id IS NOT NULL) THEN 'known'
              WHEN f.reason IS NOT NULL THEN 'failed' ELSE 'added' END AS outcome
  FROM latest_games g LEFT JOIN failures_v f USING (match_id)
)
SELECT match_id, outcome, CASE WHEN outcome = 'failed' THEN reason END AS reason,
       CASE WHEN outcome = 'added' THEN coalesce(player_rows, 0) ELSE 0 END AS player_rows
FROM judged LEFT JOIN joined USING (match_id)
