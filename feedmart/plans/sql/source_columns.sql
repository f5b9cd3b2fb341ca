-- Safe, unique summary column names per source.
WITH keys AS (
  SELECT source_id,
         CASE WHEN source_name IS NULL OR base = '' OR count(*) OVER (PARTITION BY base) > 1
              THEN coalesce(base, '') || '_' || CAST(source_id AS VARCHAR) ELSE base END AS key
  FROM (SELECT source_id, source_name,
               regexp_replace(lower(source_name), '[^a-z0-9_]', '_', 'g') AS base FROM sources) s
)
SELECT source_id, key AS column_name, 'src_' || key || '_count' AS count_column, 'src_' || key || '_count_24' AS recent_column
FROM keys
