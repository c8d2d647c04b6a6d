WITH indexes AS (
  SELECT fetched_at, regexp_extract_all(body, '<loc>\s*(.*?)\s*</loc>', 1)[-1] AS sitemap_url
  FROM web_landing WHERE status = 200 AND contains(url, '/sitemaps/index-')
),
sitemaps AS (
  SELECT url, regexp_extract_all(arg_max(body, fetched_at), '<loc>\s*(.*?)\s*</loc>', 1)[-1] AS last_loc
  FROM web_landing WHERE status = 200 GROUP BY url
),
listings AS (
  SELECT fetched_at, max(TRY_CAST(nullif(regexp_extract(last_loc, '\?match=([0-9]+)', 1), '') AS BIGINT)) AS last_match_id
  FROM indexes LEFT JOIN sitemaps ON url = sitemap_url GROUP BY fetched_at
),
runs AS (
  SELECT row_number() OVER (ORDER BY fetched_at) AS run, last_match_id,
         greatest((SELECT max(next_match_id) FROM fetch_cursor),
                  coalesce(max(last_match_id + 1) OVER (ORDER BY fetched_at), 0)) AS next_match_id
  FROM listings
),
ranges AS (
  SELECT run, coalesce(lag(next_match_id) OVER (ORDER BY run), (SELECT max(next_match_id) FROM fetch_cursor)) AS first_match_id,
         last_match_id, next_match_id
  FROM runs
),
judged AS (
  SELECT g.match_id,
         CASE WHEN g.match_id NOT IN (SELECT match_id FROM eligible_matches) THEN 'skipped'
              WHEN g.match_id IN (SELECT match_id FROM history_rows WHERE match_id IS NOT NULL) THEN 'known'
              WHEN f.reason IS NOT NULL THEN 'failed' ELSE 'added' END AS outcome
  FROM latest_games g LEFT JOIN failures_v f USING (match_id)
)
SELECT run, first_match_id, last_match_id, next_match_id, count(match_id) AS landed,
       count(*) FILTER (WHERE outcome = 'added') AS added, count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'known') AS known, count(*) FILTER (WHERE outcome = 'skipped') AS skipped
FROM ranges LEFT JOIN judged ON match_id BETWEEN first_match_id AND last_match_id
GROUP BY run, first_match_id, last_match_id, next_match_id
