-- Sources grown by every fetched URL not registered exactly, in order of first poll, then URL.
WITH fresh AS (
  SELECT source_url, min(poll_id) AS first_poll FROM feed_bodies
  WHERE source_url NOT IN (SELECT source_url FROM sources WHERE source_url IS NOT NULL)
  GROUP BY source_url
)
SELECT source_id, source_url, source_name FROM sources
UNION ALL
SELECT (SELECT coalesce(max(source_id), 0) FROM sources) + row_number() OVER (ORDER BY first_poll, source_url),
       source_url, split_part(replace(replace(source_url, 'https://', ''), 'www.', ''), '.', 1)
FROM fresh
