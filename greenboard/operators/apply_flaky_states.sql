-- The fact table with external flaky states applied (DuckDB dialect).
WITH latest AS (
  SELECT kind, doc_key, arg_max(body, (fetched_at, doc_id)) AS body FROM api_documents GROUP BY kind, doc_key
), fl AS (
  SELECT DISTINCT doc_key FROM latest WHERE kind = 'test_state' AND json_extract_string(body, '$.state') = 'flaky'
)
SELECT r.test_name, r.status, r.build_env, r.os, r.job_url, r.job_id, r.sha, r.test_duration_s,
  r.is_labeled_flaky OR (fl.doc_key IS NOT NULL) AS is_labeled_flaky, r.owner, r.is_staging_test
FROM test_result r LEFT JOIN fl ON replace(r.test_name, '/', '_') = fl.doc_key
