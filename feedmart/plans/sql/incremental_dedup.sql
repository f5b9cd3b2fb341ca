-- Dated entries repeating neither a stored article nor an earlier entry.
WITH e AS (SELECT DISTINCT ON (poll_id, source_url, pos) * FROM feed_entries),
p AS (SELECT *, regexp_replace(published, '^\s+|\s+$', '', 'g') AS s FROM e),
r AS (
  SELECT *, regexp_matches(lower(s), '^(?:(?:mon|tue|wed|thu|fri|sat|sun),\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|[a-z]+)$') AS is_rfc,
         regexp_extract(lower(s), '^(?:(?:mon|tue|wed|thu|fri|sat|sun),\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|[a-z]+)$', ['d', 'mo', 'y', 'h', 'mi', 'sec', 'z']) AS g,
         regexp_matches(s, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$') AS is_iso
  FROM p
),
dated AS (
  SELECT * EXCLUDE (s, is_rfc, g, is_iso),
    CASE
      WHEN is_rfc THEN
        try(make_timestamp(
              CASE WHEN length(g.y) = 2 THEN 2000 + TRY_CAST(g.y AS INT) ELSE TRY_CAST(g.y AS INT) END,
              CASE WHEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], g.mo) > 0 THEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], g.mo) END,
              TRY_CAST(g.d AS INT),
              CASE WHEN TRY_CAST(g.h AS INT) <= 23 THEN TRY_CAST(g.h AS INT) END,
              CASE WHEN TRY_CAST(g.mi AS INT) <= 59 THEN TRY_CAST(g.mi AS INT) END,
              CASE WHEN coalesce(TRY_CAST(nullif(g.sec, '') AS INT), 0) <= 59
                   THEN CAST(coalesce(TRY_CAST(nullif(g.sec, '') AS INT), 0) AS DOUBLE) END))
        - to_minutes(CAST(CASE
            WHEN regexp_matches(g.z, '^[+-]\d{4}$')
              THEN (CASE WHEN substr(g.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(g.z, 2, 2) AS INT) * 60 + CAST(substr(g.z, 4, 2) AS INT))
            ELSE 60 * CASE g.z WHEN 'gmt' THEN 0 WHEN 'ut' THEN 0 WHEN 'utc' THEN 0 WHEN 'z' THEN 0
                               WHEN 'est' THEN -5 WHEN 'edt' THEN -4 WHEN 'cst' THEN -6 WHEN 'cdt' THEN -5
                               WHEN 'mst' THEN -7 WHEN 'mdt' THEN -6 WHEN 'pst' THEN -8 WHEN 'pdt' THEN -7 END
          END AS BIGINT))
      WHEN is_iso THEN
        try(make_timestamp(CAST(substr(s, 1, 4) AS INT), CAST(substr(s, 6, 2) AS INT), CAST(substr(s, 9, 2) AS INT),
                           CAST(substr(s, 12, 2) AS INT), CAST(substr(s, 15, 2) AS INT), CAST(substr(s, 18, 2) AS DOUBLE)))
        - to_minutes(CAST(CASE WHEN substr(s, 20) = 'Z' THEN 0
                               ELSE (CASE WHEN substr(s, 20, 1) = '-' THEN -1 ELSE 1 END)
                                    * (CAST(substr(s, 21, 2) AS INT) * 60 + CAST(substr(s, 24, 2) AS INT)) END AS BIGINT))
    END AS item_date
  FROM r
),
c AS (SELECT poll_id, source_url, pos, link, item_date FROM dated WHERE item_date IS NOT NULL)
SELECT * FROM c
WHERE link IS NULL OR (
  NOT EXISTS (SELECT 1 FROM news n WHERE n.item_url = c.link AND n.item_date = c.item_date)
  AND NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.link = c.link AND c2.item_date = c.item_date
                  AND (c2.poll_id < c.poll_id
                       OR (c2.poll_id = c.poll_id AND c2.source_url < c.source_url)
                       OR (c2.poll_id = c.poll_id AND c2.source_url = c.source_url AND c2.pos < c.pos))))
