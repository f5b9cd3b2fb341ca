-- Articles per label dated after 2024-03-24 00:00:00 (future rows included).
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
)
SELECT label AS categ_name, CAST(sum(CASE WHEN item_date > TIMESTAMP '2024-03-24 00:00:00' THEN 1 ELSE 0 END) AS BIGINT) AS total_count_24
FROM lab GROUP BY label
