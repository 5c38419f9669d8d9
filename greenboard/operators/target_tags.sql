-- Per log and label the flaky tag and owning team (DuckDB dialect).
WITH ev AS (
  SELECT sha || '/' || job_id || '/' || file_name AS log_key, sha, job_id, file_name, line_no, line
  FROM build_log_lines WHERE json_valid(line)
), t AS (
  SELECT log_key, line_no, json_extract_string(line, '$.id.targetConfigured.label') AS label,
    CAST(json_extract(line, '$.configured.tag') AS VARCHAR[]) AS tags
  FROM ev WHERE json_extract(line, '$.id.targetConfigured') IS NOT NULL
    AND (json_extract_string(line, '$.configured.targetKind') IS NULL
         OR strpos(json_extract_string(line, '$.configured.targetKind'), 'test') > 0)
), tt AS (
  SELECT *, list_filter(tags, lambda x: starts_with(x, 'team:')) AS teams FROM t
)
SELECT log_key, label, bool_or(coalesce(list_contains(tags, 'flaky'), false)) AS is_flaky,
  replace(arg_max(teams[-1], line_no) FILTER (WHERE len(teams) > 0), 'team:', '') AS owner
FROM tt GROUP BY log_key, label
