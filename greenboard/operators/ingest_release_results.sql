-- Release tests as test_result rows (DuckDB dialect).
WITH latest AS (
  SELECT kind, doc_key, arg_max(body, (fetched_at, doc_id)) AS body FROM api_documents GROUP BY kind, doc_key
), rel AS (
  SELECT r.doc_key, split_part(r.doc_key, '/', 1) AS sha, substr(r.doc_key, strpos(r.doc_key, '/') + 1) AS job_id,
    json_extract_string(c.body, '$.name') AS name, json_extract_string(c.body, '$.team') AS team,
    CASE WHEN json_extract_string(r.body, '$.status') IN ('finished', 'success') THEN 'PASSED' ELSE 'FAILED' END AS status,
    CAST(json_extract(r.body, '$.runtime') AS DOUBLE) AS runtime,
    json_extract_string(r.body, '$.buildkite_url') AS job_url,
    CAST(json_extract(r.body, '$.stable') AS BOOLEAN) AS stable
  FROM latest r JOIN latest c ON r.doc_key = c.doc_key
  WHERE r.kind = 'release_result' AND c.kind = 'release_config'
)
SELECT ':release://' || name AS test_name, status, '' AS build_env, '' AS os, job_url, job_id, sha,
  runtime AS test_duration_s, false AS is_labeled_flaky, team AS owner, stable AS is_staging_test
FROM rel
