-- Sources grown by the unregistered URLs of the list in force at 2024-02-01 00:00:00.
WITH chosen AS (
  SELECT config_id, text FROM source_config WHERE set_at <= TIMESTAMP '2024-02-01 00:00:00'
  ORDER BY set_at DESC, config_id DESC LIMIT 1
),
pieces AS (
  SELECT urls[i] AS source_url, i AS position
  FROM (SELECT list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS urls FROM chosen),
       LATERAL (SELECT unnest(range(1, len(urls) + 1)) AS i)
),
fresh AS (
  SELECT source_url, min(position) AS position FROM pieces
  WHERE source_url NOT IN (SELECT source_url FROM sources WHERE source_url IS NOT NULL)
  GROUP BY source_url
)
SELECT source_id, source_url, source_name FROM sources
UNION ALL
SELECT (SELECT coalesce(max(source_id), 0) FROM sources) + row_number() OVER (ORDER BY position),
       source_url, split_part(replace(replace(source_url, 'https://', ''), 'www.', ''), '.', 1)
FROM fresh
