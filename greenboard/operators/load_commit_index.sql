-- The commit index: newest 80 feed entries numbered in feed order (DuckDB dialect).
SELECT sha, CAST(floor(epoch(CAST(commit.author.date AS TIMESTAMPTZ))) AS BIGINT) AS unix_time,
       CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx,
       split_part(commit.message, chr(10), 1) AS message, html_url AS url,
       CASE WHEN author IS NULL THEN '' ELSE author.avatar_url END AS avatar_url
FROM (SELECT * FROM commit_feed ORDER BY pos LIMIT 80)
