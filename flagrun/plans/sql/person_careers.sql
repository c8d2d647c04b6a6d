WITH RECURSIVE names AS (
  SELECT name, regexp_replace(lower(regexp_replace(name, '^[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]+$', '', 'g')), '(\p{L})σ($|[^\p{L}])', '\1ς\2', 'g') AS key
  FROM (SELECT player AS name FROM name_aliases UNION SELECT new_name FROM name_aliases UNION SELECT player FROM profile_cache)
),
links AS (
  SELECT o.key AS a, n.key AS b FROM name_aliases x JOIN names o ON o.name = x.player JOIN names n ON n.name = x.new_name
  UNION
  SELECT o.key, n.key FROM profile_cache x JOIN profile_cache y ON x.url = y.url AND x.url <> ''
  JOIN names o ON o.name = x.player JOIN names n ON n.name = y.player
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
careers AS (
  SELECT player_key, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
         sum(CAST(round(minutes * 10) AS BIGINT)) AS tenths
  FROM player_outcomes_v GROUP BY player_key
),
reached AS (
  SELECT player_key AS start, player_key AS node FROM careers
  UNION
  SELECT r.start, l.b FROM reached r JOIN both_ways l ON l.a = r.node
),
people AS (SELECT start AS player_key, min(node) FILTER (WHERE node IN (SELECT player_key FROM careers)) AS person
           FROM reached GROUP BY start)
SELECT person, count(*) AS names, CAST(sum(games) AS BIGINT) AS games, CAST(sum(wins) AS BIGINT) AS wins,
       sum(wins) / sum(games) AS win_pct, sum(tenths) / 10 AS minutes
FROM careers JOIN people USING (player_key) GROUP BY person
