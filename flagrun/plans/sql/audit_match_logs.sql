WITH box AS (
  UNPIVOT (SELECT match_id, player, CAST(sum(captures) AS BIGINT) AS captures, CAST(sum(grabs) AS BIGINT) AS grabs,
                  CAST(sum(drops) AS BIGINT) AS drops, CAST(sum(returns) AS BIGINT) AS returns
           FROM (SELECT DISTINCT * FROM roster) SEMI JOIN eligible_matches USING (match_id) GROUP BY ALL)
  ON captures, grabs, drops, returns INTO NAME counter VALUE box_count
),
logged AS (
  SELECT match_id, player, kind || 's' AS counter, count(*) AS log_count
  FROM (SELECT DISTINCT r.* FROM flag_log r SEMI JOIN eligible_matches USING (match_id)) r,
       (VALUES ('Grab Opponent flag', 'grab'), ('Grab Temporary flag', 'grab'), ('Drop Opponent flag', 'drop'),
               ('Drop Temporary flag', 'drop'), ('Capture Opponent flag', 'capture'),
               ('Capture Temporary flag', 'capture'), ('Return', 'return')) k(label, kind)
  WHERE r.label = k.label GROUP BY ALL
)
SELECT match_id, player, counter, coalesce(box_count, 0) AS box_count, coalesce(log_count, 0) AS log_count
FROM box FULL JOIN logged USING (match_id, player, counter)
WHERE coalesce(box_count, 0) <> coalesce(log_count, 0)
