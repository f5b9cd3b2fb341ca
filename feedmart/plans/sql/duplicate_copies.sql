-- Rows repeating a lower-id row's URL and date, with that group's lowest row.
WITH firsts AS (
  SELECT item_url, item_date, min(item_id) AS kept_item_id FROM news WHERE item_url IS NOT NULL GROUP BY 1, 2
)
SELECT n.item_id, f.kept_item_id, n.source_id, k.source_id AS kept_source_id, n.source_id = k.source_id AS same_source
FROM news n JOIN firsts f ON n.item_url = f.item_url AND n.item_date = f.item_date
JOIN news k ON k.item_id = f.kept_item_id
WHERE n.item_id > f.kept_item_id
