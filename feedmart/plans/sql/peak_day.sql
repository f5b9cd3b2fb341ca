-- Busiest day per label, the latest on a tie.
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
),
daily AS (SELECT label, CAST(item_date AS DATE) AS d, count(*) AS cnt FROM lab GROUP BY 1, 2)
SELECT label AS categ_name, arg_max(d, cnt * 100000 + (d - DATE '1900-01-01')) AS max_date FROM daily GROUP BY label
