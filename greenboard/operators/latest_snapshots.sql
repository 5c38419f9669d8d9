-- The newest blocker snapshots (DuckDB dialect).
SELECT CAST(row_number() OVER (ORDER BY modified_at DESC, key DESC) AS INTEGER) AS rank, key, modified_at
FROM blocker_snapshots ORDER BY modified_at DESC, key DESC LIMIT 100
