-- When each test was on alert, commit by commit (DuckDB dialect).
WITH c AS (
  SELECT pos, sha, row_number() OVER (ORDER BY pos DESC) AS n, CAST(commit.author.date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS written
  FROM commit_feed
), f AS (
  SELECT r.test_name, c.n, count(*) AS failed FROM test_result r JOIN c ON c.sha = r.sha WHERE r.status = 'FAILED' GROUP BY ALL
), a AS (
  SELECT 'failing' AS kind, f.test_name, c.n, sum(f.failed) AS failed FROM f JOIN c ON c.n BETWEEN f.n AND f.n + 5
  GROUP BY ALL HAVING sum(f.failed) >= 3
  UNION ALL
  SELECT 'flaky', f.test_name, c.n, sum(f.failed) FROM f JOIN c ON c.n BETWEEN f.n AND f.n + 19
  GROUP BY ALL HAVING sum(f.failed) >= 5 AND max(f.n) >= c.n - 2
), e AS (
  SELECT kind, test_name, min(n) AS raised, max(n) + 1 AS cleared, count(*) AS n_commits, max(failed) AS peak
  FROM (SELECT *, n - row_number() OVER (PARTITION BY kind, test_name ORDER BY n) AS series FROM a) GROUP BY kind, test_name, series
)
SELECT e.kind, e.test_name, r.pos AS raised_pos, r.sha AS raised_sha, x.sha AS cleared_sha, e.n_commits,
  CAST(e.peak AS BIGINT) AS peak_failed_count,
  (SELECT min(CAST(u.as_of AS TIMESTAMP)) FROM alert_runs u WHERE u.channel = e.kind AND CAST(u.as_of AS TIMESTAMP) > r.written
     AND (x.written IS NULL OR CAST(u.as_of AS TIMESTAMP) <= x.written)) AS reported_at
FROM e JOIN c r ON r.n = e.raised LEFT JOIN c x ON x.n = e.cleared
