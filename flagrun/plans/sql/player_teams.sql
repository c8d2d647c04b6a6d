WITH j AS (
  SELECT DISTINCT match_id, seq, clock, label, player FROM flag_log WHERE contains(label, 'Join team')
)
SELECT match_id, player,
       arg_min(regexp_extract(label, '(\S+)\s*$', 1), (seq, label)) AS first_team,
       arg_max(regexp_extract(label, '(\S+)\s*$', 1), (seq, label)) AS last_team,
       count(*) AS joins
FROM j GROUP BY match_id, player
