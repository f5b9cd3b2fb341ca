-- Whether the stored summary must be rebuilt, with the drift counts.
WITH keys AS (
  SELECT source_id,
         CASE WHEN source_name IS NULL OR base = '' OR count(*) OVER (PARTITION BY base) > 1
              THEN coalesce(base, '') || '_' || CAST(source_id AS VARCHAR) ELSE base END AS key
  FROM (SELECT source_id, source_name,
               regexp_replace(lower(source_name), '[^a-z0-9_]', '_', 'g') AS base FROM sources) s
),
stored AS (
  SELECT DISTINCT regexp_extract(column_name, '^src_(.+)_count(_24)?$', 1) AS name FROM mart_columns
  WHERE regexp_matches(column_name, '^src_(.+)_count(_24)?$')
),
counts AS (
  SELECT (SELECT count(*) FROM stored WHERE name NOT IN (SELECT key FROM keys)) AS stale,
         (SELECT count(DISTINCT key) FROM keys WHERE key NOT IN (SELECT name FROM stored)) AS missing,
         (SELECT count(*) FROM mart_columns) AS n
)
SELECT stale > 0 OR missing > 0 OR n = 0 AS rebuild, stale, missing FROM counts
