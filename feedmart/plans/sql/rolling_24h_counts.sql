-- Articles in the day before each whole hour of the history, per label.
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 01:00:00', TIMESTAMP '2024-03-25 00:00:00', INTERVAL 1 HOUR)) AS h)
SELECT label AS categ_name, h AS hour_end, count(*) AS count
FROM hours JOIN lab ON lab.item_date > h - INTERVAL 1 DAY AND lab.item_date <= h
GROUP BY 1, 2
