-- Articles per label and day.
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
)
SELECT label AS categ_name, CAST(item_date AS DATE) AS day, count(*) AS count FROM lab GROUP BY 1, 2
