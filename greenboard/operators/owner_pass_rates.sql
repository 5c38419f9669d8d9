-- Per owner commit pass rate, overall and strict (DuckDB dialect).
WITH c AS (
  SELECT sha,
         CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx,
         CAST(floor(epoch(CAST(commit.author.date AS TIMESTAMPTZ))) AS BIGINT) AS unix_time,
         split_part(commit.message, chr(10), 1) AS message,
         html_url AS url,
         CASE WHEN author IS NULL THEN '' ELSE author.avatar_url END AS avatar_url
  FROM (SELECT * FROM commit_feed ORDER BY pos LIMIT 80)
), rc AS (
  SELECT r.test_name, r.status, r.build_env, r.os, r.job_url, r.job_id, r.sha, r.test_duration_s,
         r.is_labeled_flaky, coalesce(r.owner, 'unknown') AS owner,
         coalesce(r.is_staging_test, false) AS is_staging_test, c.idx, c.unix_time, c.message
  FROM test_result r JOIN c ON r.sha = c.sha
)
, per AS (
  SELECT owner, sha,
    count(*) FILTER (WHERE status = 'FAILED') AS failed,
    count(*) FILTER (WHERE lower(os) IS DISTINCT FROM 'windows' AND NOT is_labeled_flaky) AS srows,
    count(*) FILTER (WHERE lower(os) IS DISTINCT FROM 'windows' AND NOT is_labeled_flaky AND status = 'FAILED') AS sfailed
  FROM rc WHERE idx <= 100 GROUP BY owner, sha
)
SELECT owner,
  CAST(count(*) FILTER (WHERE failed = 0) AS DOUBLE) / count(*) AS rate,
  CASE WHEN count(*) FILTER (WHERE srows > 0) = 0 THEN NULL
       ELSE CAST(count(*) FILTER (WHERE srows > 0 AND sfailed = 0) AS DOUBLE) / count(*) FILTER (WHERE srows > 0) END AS strict_rate
FROM per GROUP BY owner
