-- Sources whose URL equals another source's except for case and trailing slashes.
WITH keyed AS (
  SELECT source_id, source_url, regexp_replace(lower(source_url), '/+$', '') AS normalized_url
  FROM sources WHERE source_url IS NOT NULL
)
SELECT a.normalized_url, a.source_id, a.source_url,
       (SELECT count(*) FROM news n WHERE n.source_id = a.source_id) AS articles
FROM keyed a
WHERE EXISTS (SELECT 1 FROM keyed b WHERE b.normalized_url = a.normalized_url AND b.source_id <> a.source_id)
