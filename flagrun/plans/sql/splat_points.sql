SELECT DISTINCT s.match_id, s.seq,
       CASE WHEN regexp_full_match(s.clock, '[0-9]+:[0-9]{2}(\.[0-9]{1,2})?') THEN
         CAST(regexp_extract(s.clock, '^([0-9]+)', 1) AS BIGINT) * 6000
         + CAST(regexp_extract(s.clock, ':([0-9]{2})', 1) AS BIGINT) * 100
         + CASE length(regexp_extract(s.clock, '\.([0-9]+)$', 1))
             WHEN 0 THEN 0 WHEN 1 THEN CAST(regexp_extract(s.clock, '\.([0-9]+)$', 1) AS BIGINT) * 10
             ELSE CAST(regexp_extract(s.clock, '\.([0-9]+)$', 1) AS BIGINT) END
       END AS t_cs, s.x, s.y, s.player, s.team
FROM splat_log s SEMI JOIN eligible_matches USING (match_id)
