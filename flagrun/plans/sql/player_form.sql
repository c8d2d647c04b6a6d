WITH months AS (
  SELECT regexp_replace(lower(regexp_replace(s.player, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g')), '(\p{L})σ($|[^\p{L}])', '\1ς\2', 'g') AS player_key,
         CAST(date_trunc('month', g.started_at) AS DATE) AS month, count(*) AS games,
         sum(CAST(round(s.minutes * 10) AS BIGINT)) / 10 AS minutes, sum(s.cd) AS cd, sum(s.captures) AS captures,
         sum(s.hold) AS hold, sum(s.returns) AS returns, sum(s.prevent) AS prevent, sum(s.tags) AS tags, sum(s.pops) AS pops
  FROM match_stats_v s JOIN latest_games g USING (match_id) GROUP BY ALL
),
rates AS (
  SELECT player_key, month, games, minutes, coalesce(cd / nullif(minutes / 8, 0), 0) AS cd_per_8,
         coalesce(captures / nullif(minutes / 8, 0), 0) AS captures_per_8,
         coalesce(hold / nullif(minutes / 8, 0), 0) AS hold_per_8,
         coalesce(returns / nullif(minutes / 8, 0), 0) AS returns_per_8,
         coalesce(prevent / nullif(minutes / 8, 0), 0) AS prevent_per_8, coalesce(tags / nullif(pops, 0), 0) AS kd
  FROM months
)
SELECT *, lag(cd_per_8) OVER (PARTITION BY player_key ORDER BY month) AS previous_cd_per_8 FROM rates
