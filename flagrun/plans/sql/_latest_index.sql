-- helper view: per sitemap index, its last sitemap and that sitemap's last match id
WITH pages AS (
  SELECT url, arg_max(body, fetched_at) AS body FROM web_landing WHERE status = 200 GROUP BY url
),
idx AS (
  SELECT url AS index_url, regexp_extract_all(body, '<loc>\s*(.*?)\s*</loc>', 1)[-1] AS sitemap_url
  FROM pages WHERE contains(url, '/sitemaps/index-')
)
SELECT i.index_url, i.sitemap_url,
       TRY_CAST(nullif(regexp_extract(regexp_extract_all(p.body, '<loc>\s*(.*?)\s*</loc>', 1)[-1], '\?match=([0-9]+)', 1), '') AS BIGINT) AS latest_match_id
FROM idx i LEFT JOIN pages p ON p.url = i.sitemap_url
