-- Per distinct test name the last listed issue naming it (DuckDB dialect).
WITH sig AS (
  SELECT nullif(regexp_extract(body, 'DataCaseName-(.*)-END', 1), '') AS test_name, issue_number, html_url, state
  FROM issues
), last AS (
  SELECT test_name, max(issue_number) AS issue_number FROM sig WHERE test_name IS NOT NULL GROUP BY test_name
)
SELECT t.test_name, l.issue_number, s.html_url AS issue_url, s.state AS issue_state
FROM (SELECT DISTINCT test_name FROM test_result) t
LEFT JOIN last l ON l.test_name = t.test_name
LEFT JOIN sig s ON s.test_name = l.test_name AND s.issue_number = l.issue_number
