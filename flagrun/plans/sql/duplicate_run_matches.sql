SELECT match_id, count(DISTINCT run_id) AS runs, min(run_id) AS first_run, max(run_id) AS last_run,
       count(*) AS rows
FROM history_rows GROUP BY match_id HAVING count(DISTINCT run_id) >= 2
