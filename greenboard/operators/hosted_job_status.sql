-- Per commit every job of the first hosted CI suite's build (DuckDB dialect).
WITH latest AS (
  SELECT kind, doc_key, arg_max(body, (fetched_at, doc_id)) AS body FROM api_documents GROUP BY kind, doc_key
), suites AS (
  SELECT doc_key AS commit,
    list_filter(CAST(json_extract(body, '$.check_suites') AS JSON[]),
      lambda s: json_extract_string(s, '$.app.slug') = 'travis-ci')[1] AS suite
  FROM latest WHERE kind = 'check_suites'
), runs AS (
  SELECT doc_key AS runs_url, CAST(json_extract(body, '$.check_runs') AS JSON[])[1] AS run
  FROM latest WHERE kind = 'check_runs'
), builds AS (
  SELECT doc_key AS build_id, json_extract_string(body, '$.commit.sha') AS build_sha,
    CAST(json_extract(body, '$.jobs') AS JSON[]) AS jobs
  FROM latest WHERE kind = 'hosted_build'
), hj AS (
  SELECT json_extract_string(run, '$.html_url') AS url, build_sha, unnest(jobs) AS job
  FROM suites JOIN runs ON json_extract_string(suite, '$.check_runs_url') = runs.runs_url
  JOIN builds ON json_extract_string(run, '$.external_id') = builds.build_id
  WHERE suite IS NOT NULL AND run IS NOT NULL
), hs AS (
  SELECT CAST(CAST(json_extract(job, '$.id') AS BIGINT) AS VARCHAR) AS job_id,
    json_extract_string(job, '$.config.os') AS os, build_sha AS commit,
    json_extract_string(job, '$.config.env') AS env, json_extract_string(job, '$.state') AS state, url,
    coalesce(epoch(TRY_CAST(json_extract_string(job, '$.finished_at') AS TIMESTAMPTZ))
             - epoch(TRY_CAST(json_extract_string(job, '$.started_at') AS TIMESTAMPTZ)), 0.0) AS duration_s
  FROM hj
)
SELECT * FROM hs
