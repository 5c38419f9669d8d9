-- Normalised test summaries of build-event logs (DuckDB dialect).
WITH ev AS (
  SELECT sha || '/' || job_id || '/' || file_name AS log_key, sha, job_id, file_name, line_no, line
  FROM build_log_lines WHERE json_valid(line)
)
SELECT log_key, line_no, json_extract_string(line, '$.id.testSummary.label') AS label,
  CASE WHEN json_extract_string(line, '$.testSummary.overallStatus') IN ('FAILED', 'TIMEOUT', 'NO_STATUS') THEN 'FAILED'
       ELSE json_extract_string(line, '$.testSummary.overallStatus') END AS status,
  TRY_CAST(json_extract_string(line, '$.testSummary.totalRunDurationMillis') AS DOUBLE) / 1000.0 AS duration_s
FROM ev WHERE json_extract(line, '$.id.testSummary') IS NOT NULL
