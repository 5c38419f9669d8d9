-- For each test that fails now, the commit that broke it (DuckDB dialect).
WITH v AS (
  SELECT test_name, idx, verdict FROM {commit_verdicts} WHERE verdict <> 'not_run'
), c AS (
  SELECT sha, CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx,
    CASE WHEN author IS NULL THEN 'unknown' ELSE author.login END AS author_login
  FROM commit_feed ORDER BY pos LIMIT 80
), p AS (
  SELECT test_name, min(idx) FILTER (WHERE verdict = 'pass') AS last_pass_idx
  FROM v GROUP BY test_name HAVING arg_min(verdict, idx) = 'failed'
), b AS (
  SELECT p.test_name, p.last_pass_idx, max(v.idx) AS broke_idx, count(*) AS n_failed
  FROM p JOIN v ON v.test_name = p.test_name AND v.verdict = 'failed' AND (p.last_pass_idx IS NULL OR v.idx < p.last_pass_idx)
  GROUP BY ALL
)
SELECT test_name, broke_idx, sha, author_login, last_pass_idx, last_pass_idx - broke_idx AS n_suspects, n_failed
FROM b JOIN c ON c.idx = b.broke_idx
