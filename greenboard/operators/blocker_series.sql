-- Dated blocker counts of the latest snapshots (DuckDB dialect).
WITH top AS (SELECT * FROM blocker_snapshots ORDER BY modified_at DESC, key DESC LIMIT 100)
SELECT key, strftime(timezone('UTC', modified_at), '%Y-%m-%d') AS date,
  CAST(coalesce(list_sum(list_transform(map_values(blockers), lambda x: coalesce(x, 0))), 0) AS BIGINT) AS num_of_blockers,
  coalesce(list_sum(list_transform(map_values(blockers), lambda x: coalesce(x, 0))), 0) <= 0 AS is_green
FROM top
