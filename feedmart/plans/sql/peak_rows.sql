-- Days tying for each label's highest daily count.
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
),
daily AS (SELECT label, CAST(item_date AS DATE) AS d, count(*) AS cnt FROM lab GROUP BY 1, 2)
SELECT a.label AS categ_name, a.d AS day, a.cnt AS peak_count FROM daily a
WHERE NOT EXISTS (SELECT 1 FROM daily b WHERE b.label IS NOT DISTINCT FROM a.label AND b.cnt > a.cnt)
