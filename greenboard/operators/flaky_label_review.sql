-- Flaky labels against what the tests do (DuckDB dialect).
WITH c AS (
  SELECT sha, CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx FROM commit_feed ORDER BY pos LIMIT 80
), rc AS (
  SELECT r.test_name, r.status, r.is_labeled_flaky, c.idx FROM test_result r JOIN c ON c.sha = r.sha
), newest AS (
  SELECT test_name, bool_or(is_labeled_flaky) AS labelled
  FROM rc WHERE idx = (SELECT min(idx) FROM rc o WHERE o.test_name = rc.test_name) GROUP BY test_name
), unstable AS (
  SELECT DISTINCT test_name, idx FROM rc WHERE status = 'FLAKY'
  UNION
  SELECT test_name, idx FROM rc WHERE status IN ('FAILED', 'PASSED') GROUP BY ALL HAVING count(DISTINCT status) = 2
), t AS (
  SELECT test_name, count(DISTINCT idx) AS ran, count(*) FILTER (WHERE status <> 'PASSED') AS others FROM rc GROUP BY test_name
), u AS (
  SELECT test_name, count(*) AS n, min(idx) AS last FROM unstable GROUP BY test_name
)
SELECT t.test_name, t.ran, coalesce(u.n, 0) AS n_unstable, u.last AS last_unstable_idx, newest.labelled AS is_labeled_flaky,
  CASE WHEN u.n > 0 AND NOT newest.labelled THEN 'label_missing'
       WHEN newest.labelled AND t.others = 0 THEN 'label_unneeded' ELSE 'ok' END AS finding
FROM t JOIN newest USING (test_name) LEFT JOIN u USING (test_name)
