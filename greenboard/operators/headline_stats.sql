-- The two headline green rates with their goal (DuckDB dialect).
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
, g AS (
  SELECT sha, count(*) FILTER (WHERE status = 'FAILED') AS failed
  FROM rc WHERE NOT is_staging_test GROUP BY sha
), s AS (
  SELECT sha, count(*) FILTER (WHERE status = 'FAILED') AS failed
  FROM rc WHERE NOT is_staging_test AND NOT coalesce(is_labeled_flaky, false) AND lower(os) IS DISTINCT FROM 'windows' GROUP BY sha
), v AS (
  SELECT 'Master Green (past 100 commits)' AS key,
         (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE failed = 0) / count(*) END FROM g) AS value
  UNION ALL
  SELECT 'Master Green (without window + flaky tests)',
         (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE failed = 0) / count(*) END FROM s)
)
SELECT key, '%' AS unit, CAST(value AS DOUBLE) AS value, 20.0::DOUBLE AS desired_value, value >= 20.0 AS goal_met FROM v
