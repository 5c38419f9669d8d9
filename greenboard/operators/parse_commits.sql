-- Every commit feed entry as a typed commit record (DuckDB dialect).
SELECT pos, sha, CAST(floor(epoch(CAST(commit.author.date AS TIMESTAMPTZ))) AS BIGINT) AS unix_time_s,
       split_part(commit.message, chr(10), 1) AS message, html_url,
       CASE WHEN author IS NULL THEN 'unknown' ELSE author.login END AS author_login,
       CASE WHEN author IS NULL THEN '' ELSE author.avatar_url END AS author_avatar_url
FROM commit_feed
