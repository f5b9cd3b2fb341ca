-- Each distinct entry with the nearest category at or above it in its run.
WITH e AS (SELECT DISTINCT ON (poll_id, source_url, pos) * FROM feed_entries)
SELECT poll_id, source_url, pos, category,
       last_value(CASE WHEN category <> '' THEN category END IGNORE NULLS)
         OVER (PARTITION BY poll_id, source_url ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_category
FROM e
