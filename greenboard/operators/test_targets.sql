-- Target-configured events of test targets (DuckDB dialect).
WITH ev AS (
  SELECT sha || '/' || job_id || '/' || file_name AS log_key, sha, job_id, file_name, line_no, line
  FROM build_log_lines WHERE json_valid(line)
)
SELECT log_key, line_no, json_extract_string(line, '$.id.targetConfigured.label') AS label,
  json_extract_string(line, '$.configured.targetKind') AS target_kind,
  CAST(json_extract(line, '$.configured.tag') AS VARCHAR[]) AS tags
FROM ev WHERE json_extract(line, '$.id.targetConfigured') IS NOT NULL
  AND (json_extract_string(line, '$.configured.targetKind') IS NULL
       OR strpos(json_extract_string(line, '$.configured.targetKind'), 'test') > 0)
