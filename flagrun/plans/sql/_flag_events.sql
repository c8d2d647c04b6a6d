-- helper view: flag events of eligible matches with kind, t_cs and first team
WITH e AS (SELECT * FROM eligible_matches),
rows AS (SELECT DISTINCT f.* FROM flag_log f SEMI JOIN e USING (match_id)),
teams AS (
  SELECT match_id, player, arg_min(regexp_extract(label, '(\S+)\s*$', 1), (seq, label)) AS team
  FROM rows WHERE contains(label, 'Join team') GROUP BY ALL
)
SELECT r.match_id, r.seq,
       CASE WHEN r.label = 'Return' THEN 'return'
            WHEN starts_with(r.label, 'Grab') THEN 'grab'
            WHEN starts_with(r.label, 'Drop') THEN 'drop' ELSE 'capture' END AS kind,
       CASE WHEN regexp_full_match(r.clock, '[0-9]+:[0-9]{2}(\.[0-9]{1,2})?') THEN
         CAST(regexp_extract(r.clock, '^([0-9]+)', 1) AS BIGINT) * 6000
         + CAST(regexp_extract(r.clock, ':([0-9]{2})', 1) AS BIGINT) * 100
         + CASE length(regexp_extract(r.clock, '\.([0-9]+)$', 1))
             WHEN 0 THEN 0 WHEN 1 THEN CAST(regexp_extract(r.clock, '\.([0-9]+)$', 1) AS BIGINT) * 10
             ELSE CAST(regexp_extract(r.clock, '\.([0-9]+)$', 1) AS BIGINT) END
       END AS t_cs,
       r.player, t.team
FROM rows r LEFT JOIN teams t USING (match_id, player)
WHERE r.label IN ('Return', 'Grab Opponent flag', 'Drop Opponent flag', 'Capture Opponent flag',
                  'Grab Temporary flag', 'Drop Temporary flag', 'Capture Temporary flag')
