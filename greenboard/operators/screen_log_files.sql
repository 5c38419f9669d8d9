-- Listed files with size, commit and whether to fetch them (DuckDB dialect).
WITH p AS (
  SELECT regexp_split_to_array(trim(substr(line, 21)), '\s+') AS f FROM log_listing
), ok AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS size, f[2] AS key FROM p
  WHERE len(f) = 2 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
SELECT key, size, split_part(key, '/', 3) AS sha, size <= 100000000 AS keep
FROM ok WHERE NOT ends_with(key, '/')
