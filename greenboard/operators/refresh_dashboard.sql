-- One full card per ranked test, from the raw feed, logs and documents (DuckDB dialect).
WITH loaded AS {etl_build_logs},
refreshed AS (WITH test_result AS (SELECT * FROM loaded) SELECT * FROM {union_results}),
test_result AS (SELECT * FROM refreshed),
timelines AS (SELECT test_name, list(verdict ORDER BY idx) AS timeline FROM {commit_verdicts} GROUP BY test_name),
links AS (
  SELECT test_name, list({'idx': idx, 'job_url': job_url, 'status': status} ORDER BY idx, job_url NULLS FIRST, status) AS links
  FROM {results_in_window} WHERE status IN ('FAILED', 'FLAKY') GROUP BY test_name
)
SELECT r.rank, r.test_name, r.score, t.timeline, coalesce(l.links, []) AS links, p.p50, p.p90, f.is_labeled_flaky, o.owner
FROM {rank_tests} r JOIN timelines t USING (test_name) LEFT JOIN links l USING (test_name)
JOIN {duration_percentiles} p USING (test_name) JOIN {labeled_flaky} f USING (test_name) JOIN {test_owners} o USING (test_name)
