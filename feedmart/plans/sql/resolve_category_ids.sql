-- Each non-empty category text with the highest id of that exact name.
SELECT c.category, (SELECT max(k.categ_id) FROM categories k WHERE k.categ_name = c.category) AS categ_id
FROM (SELECT DISTINCT category FROM feed_entries WHERE category IS NOT NULL AND category <> '') c
