-- All test results, with those of newly delivered jobs in place of their old ones (DuckDB dialect).
WITH delivered AS {etl_build_logs}
SELECT * FROM test_result
WHERE starts_with(test_name, 'bk://') OR contains(test_name, '://github-action/') OR contains(test_name, '://travis/')
  OR job_id NOT IN (SELECT job_id FROM delivered)
UNION ALL
SELECT * FROM delivered
