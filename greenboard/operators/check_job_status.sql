-- Per commit the first completed main check suite run (DuckDB dialect).
WITH latest AS (
  SELECT kind, doc_key, arg_max(body, (fetched_at, doc_id)) AS body FROM api_documents GROUP BY kind, doc_key
), suites AS (
  SELECT doc_key AS commit,
    list_filter(CAST(json_extract(body, '$.check_suites') AS JSON[]),
      lambda s: json_extract_string(s, '$.app.slug') = 'github-actions'
                AND json_extract_string(s, '$.status') = 'completed')[1] AS suite
  FROM latest WHERE kind = 'check_suites'
), runs AS (
  SELECT doc_key AS runs_url, CAST(json_extract(body, '$.check_runs') AS JSON[])[1] AS run
  FROM latest WHERE kind = 'check_runs'
), cj AS (
  SELECT CAST(CAST(json_extract(run, '$.id') AS BIGINT) AS VARCHAR) AS job_id, 'windows' AS os, commit,
    'github action main job' AS env, json_extract_string(suite, '$.conclusion') AS state,
    json_extract_string(run, '$.html_url') AS url,
    coalesce(epoch(TRY_CAST(json_extract_string(run, '$.completed_at') AS TIMESTAMPTZ))
             - epoch(TRY_CAST(json_extract_string(run, '$.started_at') AS TIMESTAMPTZ)), 0.0) AS duration_s
  FROM suites JOIN runs ON json_extract_string(suite, '$.check_runs_url') = runs.runs_url
  WHERE suite IS NOT NULL AND run IS NOT NULL
)
SELECT * FROM cj
