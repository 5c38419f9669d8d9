-- Landed, release and job results in load order, each job step checked against the rows before it (DuckDB dialect).
WITH after_release AS (
  SELECT * FROM test_result UNION ALL SELECT * FROM {ingest_release_results}
), after_builds AS (
  SELECT * FROM after_release UNION ALL
  SELECT * FROM (WITH test_result AS (SELECT * FROM after_release) SELECT * FROM {ingest_build_jobs})
), after_checks AS (
  SELECT * FROM after_builds UNION ALL
  SELECT * FROM (WITH test_result AS (SELECT * FROM after_builds) SELECT * FROM {ingest_check_jobs})
), after_hosted AS (
  SELECT * FROM after_checks UNION ALL
  SELECT * FROM (WITH test_result AS (SELECT * FROM after_checks) SELECT * FROM {ingest_hosted_jobs})
)
SELECT * REPLACE (coalesce(owner, 'unknown') AS owner, coalesce(is_staging_test, false) AS is_staging_test) FROM after_hosted
