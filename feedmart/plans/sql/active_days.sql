-- Distinct calendar days with articles, per label.
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
)
SELECT label AS categ_name, count(DISTINCT CAST(item_date AS DATE)) AS active_days FROM lab GROUP BY label
