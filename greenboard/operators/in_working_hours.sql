-- Alert runs in Pacific working hours on weekdays (DuckDB dialect).
SELECT run_id, as_of, timezone('America/Los_Angeles', as_of) AS local_time
FROM alert_runs
WHERE isodow(timezone('America/Los_Angeles', as_of)) <= 5
  AND hour(timezone('America/Los_Angeles', as_of)) >= 9 AND hour(timezone('America/Los_Angeles', as_of)) < 17
