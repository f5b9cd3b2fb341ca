-- Newest stored date per source id.
SELECT source_id, max(item_date) AS mark FROM news GROUP BY source_id
