WITH pm AS (
  SELECT match_id, count(*) AS possessions,
         count(*) FILTER (WHERE end_kind = 'capture') AS captures,
         count(*) FILTER (WHERE end_kind = 'return') AS returns,
         count(*) FILTER (WHERE end_kind = 'drop') AS drops,
         count(*) FILTER (WHERE end_kind = 'game_end') AS game_ends,
         count(*) FILTER (WHERE hold_cs >= 2000) AS long_holds,
         sum(hold_cs) AS hold_cs
  FROM possessions_v GROUP BY match_id
),
per_map AS (
  SELECT m.map_id, max(m.map_name) AS map_name, count(*) AS matches,
         CAST(coalesce(sum(p.possessions), 0) AS BIGINT) AS possessions,
         CAST(coalesce(sum(p.captures), 0) AS BIGINT) AS captures,
         CAST(coalesce(sum(p.returns), 0) AS BIGINT) AS returns,
         CAST(coalesce(sum(p.drops), 0) AS BIGINT) AS drops,
         CAST(coalesce(sum(p.game_ends), 0) AS BIGINT) AS game_ends,
         CAST(coalesce(sum(p.long_holds), 0) AS BIGINT) AS long_holds,
         CAST(coalesce(sum(p.hold_cs), 0) AS BIGINT) AS hold_cs
  FROM eligible_matches m LEFT JOIN pm p USING (match_id)
  WHERE m.match_id NOT IN (SELECT match_id FROM failures_v)
  GROUP BY m.map_id
)
SELECT *, coalesce(hold_cs / nullif(possessions, 0), 0) + 0.0 AS mean_hold_cs,
       coalesce(captures / nullif(possessions, 0), 0) + 0.0 AS capture_rate,
       coalesce(possessions / nullif(matches, 0), 0) + 0.0 AS possessions_per_match
FROM per_map
