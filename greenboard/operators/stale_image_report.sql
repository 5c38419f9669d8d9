-- Per alert run the checked nightly images built before the settled commit (DuckDB dialect).
WITH c AS (
  SELECT sha, CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS idx,
         CAST(floor(epoch(CAST(commit.author.date AS TIMESTAMPTZ))) AS BIGINT) AS unix_time
  FROM (SELECT * FROM commit_feed ORDER BY pos LIMIT 80)
), s AS (
  SELECT a.run_id, a.as_of, arg_min(c.sha, c.idx) AS sha, arg_min(c.unix_time, c.idx) AS unix_time
  FROM alert_runs a JOIN c ON to_timestamp(c.unix_time) < a.as_of - INTERVAL 3 HOUR
  GROUP BY a.run_id, a.as_of
), exp AS (
  SELECT i.image, 'nightly' || r.s || v.s AS tag, NOT (i.image = 'engine-ml' AND v.s = '-cpu') AS checked
  FROM (VALUES ('engine'), ('engine-ml')) i(image),
       (VALUES ('-py37'), ('-py38'), ('-py39'), ('-py310'), ('')) r(s),
       (VALUES ('-cpu'), ('-gpu'), ('')) v(s)
), layers AS (
  SELECT image, tag, TRY_CAST(regexp_replace(regexp_replace(json_extract_string(h.v1Compatibility, '$.created'),
           '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMP) AS t
  FROM (SELECT image, tag, unnest(history) AS h FROM image_manifests)
), built AS (SELECT image, tag, max(t) AS built_at FROM layers GROUP BY image, tag)
SELECT s.run_id, e.image, e.tag, b.built_at, substr(s.sha, 1, 6) AS sha_short
FROM s, exp e JOIN built b ON b.image = e.image AND b.tag = e.tag
WHERE e.checked AND b.built_at < CAST(to_timestamp(s.unix_time) AT TIME ZONE 'UTC' AS TIMESTAMP)
