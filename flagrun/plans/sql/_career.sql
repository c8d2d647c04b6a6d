-- helper view: per player key over valid matches, record, minutes and totals
SELECT player_key, arg_min(player, (match_id, run_id, player)) AS player,
       count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) - count(*) FILTER (WHERE won) AS losses,
       count(*) FILTER (WHERE colour = 'red') AS red_games,
       count(*) FILTER (WHERE colour = 'blue') AS blue_games,
       count(*) FILTER (WHERE won) / count(*) AS win_pct,
       coalesce(count(*) FILTER (WHERE won AND colour = 'red') / nullif(count(*) FILTER (WHERE colour = 'red'), 0), 0) AS red_win_pct,
       coalesce(count(*) FILTER (WHERE won AND colour = 'blue') / nullif(count(*) FILTER (WHERE colour = 'blue'), 0), 0) AS blue_win_pct,
       sum(round_even(minutes * 10, 0)) / 10 AS minutes,
       sum(captures) AS captures, sum(grabs) AS grabs, sum(hold) AS hold, sum(drops) AS drops,
       sum(pops) AS pops, sum(returns) AS returns, sum(tags) AS tags, sum(prevent) AS prevent,
       sum(pups) AS pups, sum(pups_available) AS pups_available, sum(block) AS block,
       sum(button) AS button, sum(support) AS support, sum(hold_against) AS hold_against,
       sum(long_holds) AS long_holds, sum(flaccids) AS flaccids, sum(handoffs) AS handoffs,
       sum(good_handoffs) AS good_handoffs, sum(captures_off_handoffs) AS captures_off_handoffs,
       sum(quick_returns) AS quick_returns, sum(key_returns) AS key_returns,
       sum(returns_in_base) AS returns_in_base, sum(ndpops) AS ndpops, sum(nrtags) AS nrtags,
       sum(kf) AS kf, sum(cd) AS cd
FROM player_outcomes_v GROUP BY player_key
