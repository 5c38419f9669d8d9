-- Ranked tests of all owners, release tests excluded (DuckDB dialect).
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
, w AS (
  SELECT test_name,
    coalesce(sum(CASE WHEN status = 'FAILED' THEN 100 - idx END), 0) AS failed,
    coalesce(sum(CASE WHEN status = 'FLAKY' THEN 100 - idx END), 0) AS flaky,
    coalesce(sum(CASE WHEN status = 'PASSED' AND test_duration_s > 600 THEN 100 - idx END), 0) AS slow,
    coalesce(sum(CASE WHEN status = 'FAILED' AND idx < 10 THEN 10 - idx END), 0) AS recent
  FROM rc WHERE idx < 100 GROUP BY test_name
), s AS (
  SELECT test_name,
    CAST(recent * 1000000000
         + failed * (CASE WHEN strpos(test_name, 'release://') > 0 THEN 1 ELSE 0 END) * 1000000
         + failed * 1000 + flaky * 100 + slow AS DOUBLE) / 1000.0 AS score
  FROM w WHERE failed + flaky + slow > 0
), o AS (SELECT test_name, min(coalesce(owner, 'unknown')) AS owner FROM test_result GROUP BY test_name)
SELECT s.test_name, o.owner, s.score FROM s LEFT JOIN o ON s.test_name = o.test_name
WHERE strpos(s.test_name, 'release://') = 0
