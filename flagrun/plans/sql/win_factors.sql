WITH counts AS (
  UNPIVOT (SELECT match_id, team_key, cd, captures, grabs, hold, drops, pops, returns, tags, prevent, pups, block, button, support,
    hold_against, ndpops, nrtags, kf, long_holds, flaccids, handoffs, good_handoffs,
    captures_off_handoffs, quick_returns, key_returns, returns_in_base FROM clean_history_v)
  ON cd, captures, grabs, hold, drops, pops, returns, tags, prevent, pups, block, button, support,
    hold_against, ndpops, nrtags, kf, long_holds, flaccids, handoffs, good_handoffs,
    captures_off_handoffs, quick_returns, key_returns, returns_in_base
  INTO NAME statistic VALUE amount
),
sums AS (
  SELECT c.match_id, c.statistic, m.winner, sum(amount) FILTER (WHERE team_key = 'red') AS red,
         sum(amount) FILTER (WHERE team_key = 'blue') AS blue
  FROM counts c JOIN match_results_v m USING (match_id)
  GROUP BY ALL
)
SELECT statistic, count(*) FILTER (WHERE red <> blue) AS matches,
       count(*) FILTER (WHERE red <> blue AND (red > blue) = (winner = 'red')) AS wins,
       coalesce(wins / nullif(matches, 0), 0) AS win_pct
FROM sums GROUP BY statistic
