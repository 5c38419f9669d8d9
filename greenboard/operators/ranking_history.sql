-- The test ranking as it stood at every commit (DuckDB dialect).
WITH c AS (
  SELECT pos, sha, row_number() OVER (ORDER BY pos) AS n FROM commit_feed
), rc AS (
  SELECT h.pos, h.sha, h.n, r.test_name, r.status, r.test_duration_s, c.n - h.n AS idx
  FROM c h JOIN c ON c.n BETWEEN h.n AND h.n + 79 JOIN test_result r ON r.sha = c.sha
), w AS (
  SELECT pos, sha, n, test_name,
    coalesce(sum(100 - idx) FILTER (WHERE status = 'FAILED'), 0) AS failed,
    coalesce(sum(100 - idx) FILTER (WHERE status = 'FLAKY'), 0) AS flaky,
    coalesce(sum(100 - idx) FILTER (WHERE status = 'PASSED' AND test_duration_s > 600), 0) AS slow,
    coalesce(sum(10 - idx) FILTER (WHERE status = 'FAILED' AND idx < 10), 0) AS recent
  FROM rc GROUP BY ALL
), s AS (
  SELECT pos, sha, n, test_name, recent * 1000000000 + failed * 1000 + flaky * 100 + slow
    + CASE WHEN contains(test_name, 'release://') THEN failed * 1000000 ELSE 0 END AS thousandths
  FROM w WHERE failed + flaky + slow > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY n ORDER BY thousandths DESC, test_name) AS rank FROM s
)
SELECT r.pos, r.sha, r.rank, r.test_name, CAST(r.thousandths AS DOUBLE) / 1000 AS score, o.rank AS previous_rank
FROM r LEFT JOIN r o ON o.n = r.n + 1 AND o.test_name = r.test_name
