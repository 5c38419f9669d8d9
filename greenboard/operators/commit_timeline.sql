-- Per test and indexed commit status counts with commit details (DuckDB dialect).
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
, cnt AS (
  SELECT test_name, idx,
    count(*) FILTER (WHERE status = 'FAILED') AS f, count(*) FILTER (WHERE status = 'FLAKY') AS k,
    count(*) FILTER (WHERE status = 'PASSED') AS p
  FROM rc GROUP BY test_name, idx
)
SELECT t.test_name, c.idx, c.message, c.url, c.avatar_url,
       CAST(cnt.f AS BIGINT) AS num_failed, CAST(cnt.k AS BIGINT) AS num_flaky, CAST(cnt.p AS BIGINT) AS num_passed
FROM (SELECT DISTINCT test_name FROM rc) t CROSS JOIN c
LEFT JOIN cnt ON cnt.test_name = t.test_name AND cnt.idx = c.idx
