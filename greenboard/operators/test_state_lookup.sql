-- External state of each distinct test name, defaulting to passing (DuckDB dialect).
WITH latest AS (
  SELECT kind, doc_key, arg_max(body, (fetched_at, doc_id)) AS body FROM api_documents GROUP BY kind, doc_key
)
SELECT t.test_name, replace(t.test_name, '/', '_') AS state_key,
  coalesce(json_extract_string(l.body, '$.state'), 'passing') AS state
FROM (SELECT DISTINCT test_name FROM test_result) t
LEFT JOIN latest l ON l.kind = 'test_state' AND l.doc_key = replace(t.test_name, '/', '_')
