-- Expected nightly image tags, whether checked and whether present (DuckDB dialect).
WITH exp AS (
  SELECT i.image, 'nightly' || r.s || v.s AS tag, NOT (i.image = 'engine-ml' AND v.s = '-cpu') AS checked
  FROM (VALUES ('engine'), ('engine-ml')) i(image),
       (VALUES ('-py37'), ('-py38'), ('-py39'), ('-py310'), ('')) r(s),
       (VALUES ('-cpu'), ('-gpu'), ('')) v(s)
)
SELECT image, tag, checked,
  EXISTS (SELECT 1 FROM image_manifests m WHERE m.image = exp.image AND m.tag = exp.tag) AS present
FROM exp
