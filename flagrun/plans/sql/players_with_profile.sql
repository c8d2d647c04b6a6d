SELECT DISTINCT r.player, p.url FROM roster r JOIN profile_cache p ON p.player = r.player AND p.url <> ''
