-- Typed events of build-log lines with provenance (DuckDB dialect).
WITH ev AS (
  SELECT sha || '/' || job_id || '/' || file_name AS log_key, sha, job_id, file_name, line_no, line
  FROM build_log_lines WHERE starts_with(file_name, 'bazel_log.') AND json_valid(line)
)
SELECT log_key, line_no, json_extract_string(line, '$.id.targetConfigured.label') AS target_label,
  json_extract_string(line, '$.id.testSummary.label') AS summary_label,
  json_extract(line, '$.id.configuration') IS NOT NULL AS has_configuration,
  json_extract_string(line, '$.configured.targetKind') AS target_kind,
  CAST(json_extract(line, '$.configured.tag') AS VARCHAR[]) AS tags,
  CAST(json_extract(line, '$.configuration.makeVariable') AS MAP(VARCHAR, VARCHAR)) AS make_variables,
  json_extract_string(line, '$.testSummary.overallStatus') AS overall_status,
  json_extract_string(line, '$.testSummary.totalRunDurationMillis') AS duration_ms
FROM ev
