WITH m AS (SELECT DISTINCT map_name, left(replace(replace(map_name, ' ', '_'), '/', '_'), 31) AS slug
           FROM match_results_v WHERE map_name IS NOT NULL)
SELECT map_name, slug, count(*) OVER (PARTITION BY slug) > 1 AS collides FROM m
