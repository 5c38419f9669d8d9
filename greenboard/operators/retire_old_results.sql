-- Results of commits that left the index, per test and commit (DuckDB dialect).
SELECT test_name, sha, count(*) FILTER (WHERE status = 'FAILED') AS n_failed, count(*) FILTER (WHERE status = 'FLAKY') AS n_flaky,
  count(*) FILTER (WHERE status = 'PASSED') AS n_passed, count(*) FILTER (WHERE status NOT IN ('FAILED', 'FLAKY', 'PASSED')) AS n_other,
  sum(test_duration_s) AS total_duration_s, bool_or(is_labeled_flaky) AS is_labeled_flaky, min(owner) AS owner
FROM test_result
WHERE sha IN (SELECT sha FROM commit_feed) AND sha NOT IN (SELECT sha FROM commit_feed ORDER BY pos LIMIT 80)
GROUP BY test_name, sha
