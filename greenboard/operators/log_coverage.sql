-- Per build log, landed or listed, whether it was loaded and what it gave (DuckDB dialect).
WITH landed AS (
  SELECT sha, job_id, file_name, count(*) AS n_lines, count(*) FILTER (WHERE NOT json_valid(line)) AS n_invalid,
    count(*) FILTER (WHERE CASE WHEN json_valid(line) THEN json_extract(line, '$.id.testSummary') IS NOT NULL END) AS n_summaries
  FROM build_log_lines WHERE starts_with(file_name, 'bazel_log.') GROUP BY ALL
), listed AS (
  SELECT k[3] AS sha, k[4] AS job_id, k[5] AS file_name, max(size) AS size
  FROM (SELECT string_split(key, '/') AS k, size FROM {screen_log_files})
  WHERE len(k) = 5 AND k[1] = 'ci-events' AND k[2] = 'main' AND starts_with(k[5], 'bazel_log.') GROUP BY ALL
), o AS (
  SELECT sha, job_id, file_name, size, coalesce(n_lines, 0) AS n_lines, coalesce(n_invalid, 0) AS n_invalid, n_summaries,
    CASE WHEN size > 100000000 THEN 'too_large' WHEN n_lines IS NULL THEN 'not_landed'
         WHEN job_id NOT IN (SELECT job_id FROM job_metadata) THEN 'no_metadata' ELSE 'loaded' END AS outcome
  FROM landed FULL JOIN listed USING (sha, job_id, file_name)
)
SELECT sha, job_id, file_name, size, n_lines, n_invalid, outcome,
  CASE WHEN outcome = 'loaded' THEN n_summaries ELSE 0 END AS n_results
FROM o
