-- Per image manifest the creation time of its newest layer, offsets discarded (DuckDB dialect).
WITH m AS (SELECT row_number() OVER () AS rid, image, tag, history FROM image_manifests),
layers AS (
  SELECT rid, TRY_CAST(regexp_replace(regexp_replace(json_extract_string(h.v1Compatibility, '$.created'),
           '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMP) AS t
  FROM (SELECT rid, unnest(history) AS h FROM m)
)
SELECT m.image, m.tag, (SELECT max(t) FROM layers l WHERE l.rid = m.rid) AS built_at FROM m
