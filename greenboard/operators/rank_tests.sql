-- Tests ranked by recency-weighted failure priority (DuckDB dialect).
WITH c AS (
  SELECT sha, CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx
  FROM (SELECT * FROM commit_feed ORDER BY pos LIMIT 80)
), rc AS (
  SELECT r.test_name, r.status, r.test_duration_s, r.is_labeled_flaky, c.idx
  FROM test_result r JOIN c ON r.sha = c.sha
), w AS (
  SELECT test_name,
    CAST(coalesce(sum(CASE WHEN status = 'FAILED' THEN 100 - idx END), 0) AS BIGINT) AS failed,
    CAST(coalesce(sum(CASE WHEN status = 'FLAKY' THEN 100 - idx END), 0) AS BIGINT) AS flaky,
    CAST(coalesce(sum(CASE WHEN status = 'PASSED' AND test_duration_s > 600 THEN 100 - idx END), 0) AS BIGINT) AS slow,
    CAST(coalesce(sum(CASE WHEN status = 'FAILED' AND idx < 10 THEN 10 - idx END), 0) AS BIGINT) AS recent
  FROM rc WHERE idx < 100 GROUP BY test_name
), s AS (
  SELECT test_name,
    CAST(recent * 1000000000
         + failed * (CASE WHEN strpos(test_name, 'release://') > 0 THEN 1 ELSE 0 END) * 1000000
         + failed * 1000 + flaky * 100 + slow AS DOUBLE) / 1000.0 AS score
  FROM w WHERE failed + flaky + slow > 0
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, test_name) AS BIGINT) AS rank, test_name, score
FROM s
