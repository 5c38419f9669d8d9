-- One row per pipeline job node on the cached build pages (DuckDB dialect).
WITH b AS (
  SELECT unnest(CAST(json_extract(body, '$.data.pipeline.builds.edges') AS JSON[])) AS b
  FROM api_documents WHERE kind = 'ci_build_page'
), e AS (
  SELECT unnest(CAST(json_extract(b, '$.node.jobs.edges') AS JSON[])) AS e FROM b
), n AS (
  SELECT json_extract(e, '$.node') AS n FROM e WHERE json_extract_string(e, '$.node.uuid') IS NOT NULL
), jobs AS (
  SELECT n, json_extract_string(n, '$.uuid') AS job_id, json_extract_string(n, '$.label') AS label,
    CAST(json_extract(n, '$.passed') AS BOOLEAN) AS passed, json_extract_string(n, '$.state') AS state,
    json_extract_string(n, '$.url') AS url, json_extract_string(n, '$.build.commit') AS commit,
    TRY_CAST(json_extract_string(n, '$.startedAt') AS TIMESTAMPTZ) AS started_at,
    TRY_CAST(json_extract_string(n, '$.finishedAt') AS TIMESTAMPTZ) AS finished_at
  FROM n
)
SELECT job_id, label, passed, state, url, commit, started_at, finished_at FROM jobs
