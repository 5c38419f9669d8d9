-- Test summaries with flaky label, owner and staging flag of their own log (DuckDB dialect).
WITH ev AS (
  SELECT sha || '/' || job_id || '/' || file_name AS log_key, sha, job_id, file_name, line_no, line
  FROM build_log_lines WHERE json_valid(line)
), t AS (
  SELECT log_key, line_no, json_extract_string(line, '$.id.targetConfigured.label') AS label,
    CAST(json_extract(line, '$.configured.tag') AS VARCHAR[]) AS tags
  FROM ev WHERE json_extract(line, '$.id.targetConfigured') IS NOT NULL
    AND (json_extract_string(line, '$.configured.targetKind') IS NULL
         OR strpos(json_extract_string(line, '$.configured.targetKind'), 'test') > 0)
), tags AS (
  SELECT log_key, label, bool_or(coalesce(list_contains(tags, 'flaky'), false)) AS is_flaky,
    replace(arg_max(list_filter(tags, lambda x: starts_with(x, 'team:'))[-1], line_no)
            FILTER (WHERE len(list_filter(tags, lambda x: starts_with(x, 'team:'))) > 0), 'team:', '') AS owner
  FROM t GROUP BY log_key, label
), stg AS (
  SELECT log_key, bool_or(coalesce(json_extract(line, '$.id.configuration') IS NOT NULL
    AND json_extract_string(line, '$.configuration.makeVariable.CI_STAGING_TESTS') = '1', false)) AS is_staging
  FROM ev GROUP BY log_key
), s AS (
  SELECT log_key, sha, job_id, file_name, line_no, json_extract_string(line, '$.id.testSummary.label') AS label,
    CASE WHEN json_extract_string(line, '$.testSummary.overallStatus') IN ('FAILED', 'TIMEOUT', 'NO_STATUS') THEN 'FAILED'
         ELSE json_extract_string(line, '$.testSummary.overallStatus') END AS status,
    TRY_CAST(json_extract_string(line, '$.testSummary.totalRunDurationMillis') AS DOUBLE) / 1000.0 AS duration_s
  FROM ev WHERE json_extract(line, '$.id.testSummary') IS NOT NULL
), e AS (
  SELECT s.*, coalesce(tags.is_flaky, false) AS is_labeled_flaky, coalesce(tags.owner, 'unknown') AS owner,
    coalesce(stg.is_staging, false) AS is_staging,
    CASE WHEN coalesce(stg.is_staging, false) THEN s.label || ' (staging)' ELSE s.label END AS test_name
  FROM s LEFT JOIN tags ON s.log_key = tags.log_key AND s.label IS NOT DISTINCT FROM tags.label
  LEFT JOIN stg ON s.log_key = stg.log_key
)
SELECT log_key, line_no, test_name, status, duration_s, is_labeled_flaky, owner, is_staging FROM e
