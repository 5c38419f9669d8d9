-- Per alert run the lowest-position commit older than three hours (DuckDB dialect).
WITH c AS (
  SELECT sha, CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx,
         CAST(floor(epoch(CAST(commit.author.date AS TIMESTAMPTZ))) AS BIGINT) AS unix_time
  FROM (SELECT * FROM commit_feed ORDER BY pos LIMIT 80)
), s AS (
  SELECT a.run_id, a.as_of, arg_min(c.sha, c.idx) AS sha, arg_min(c.unix_time, c.idx) AS unix_time
  FROM alert_runs a JOIN c ON to_timestamp(c.unix_time) < a.as_of - INTERVAL 3 HOUR
  GROUP BY a.run_id, a.as_of
)
SELECT run_id, as_of, sha, unix_time FROM s
