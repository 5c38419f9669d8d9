-- Which issues about tests to close, reopen or merge (DuckDB dialect).
WITH i AS (
  SELECT issue_number, nullif(regexp_extract(body, 'DataCaseName-(.*)-END', 1), '') AS test_name, state FROM issues
), v AS (
  SELECT test_name, idx, verdict FROM {commit_verdicts} WHERE verdict <> 'not_run'
), t AS (
  SELECT test_name, arg_min(verdict, idx) AS verdict, count(*) FILTER (WHERE verdict <> 'pass') AS others FROM v GROUP BY test_name
)
SELECT i.issue_number, i.test_name, i.state, t.verdict, CASE
  WHEN i.state = 'open' AND EXISTS (SELECT 1 FROM i o WHERE o.test_name = i.test_name AND o.state = 'open' AND o.issue_number > i.issue_number)
    THEN 'duplicate'
  WHEN i.state = 'open' AND t.others = 0 THEN 'close'
  WHEN i.state = 'closed' AND t.verdict = 'failed' AND NOT EXISTS (
    SELECT 1 FROM i o WHERE o.test_name = i.test_name AND (o.state = 'open' OR o.issue_number > i.issue_number)) THEN 'reopen'
  ELSE 'none' END AS action
FROM i LEFT JOIN t ON t.test_name = i.test_name WHERE i.test_name IS NOT NULL
