-- Per commit whether all its hosted CI jobs have finished (DuckDB dialect).
WITH latest AS (
  SELECT kind, doc_key, arg_max(body, (fetched_at, doc_id)) AS body FROM api_documents GROUP BY kind, doc_key
), j AS (
  SELECT json_extract_string(body, '$.commit.sha') AS commit, unnest(CAST(json_extract(body, '$.jobs') AS JSON[])) AS job
  FROM latest WHERE kind = 'hosted_build'
)
SELECT commit, CAST(count(*) AS BIGINT) AS n_jobs,
  count(*) FILTER (WHERE json_extract_string(job, '$.state') IN ('created', 'started')) = 0 AS is_complete
FROM j GROUP BY commit
