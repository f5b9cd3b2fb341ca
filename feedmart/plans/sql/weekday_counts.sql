-- Articles per ISO weekday and label.
WITH lab AS (
  SELECT n.*, COALESCE(g.categ_group_name, c.categ_name) AS label
  FROM news n
  LEFT JOIN categories c ON n.categ_id = c.categ_id
  LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
)
SELECT label AS categ_name,
       count(*) FILTER (WHERE isodow(item_date) = 1) AS mon_count,
       count(*) FILTER (WHERE isodow(item_date) = 2) AS tue_count,
       count(*) FILTER (WHERE isodow(item_date) = 3) AS wed_count,
       count(*) FILTER (WHERE isodow(item_date) = 4) AS thu_count,
       count(*) FILTER (WHERE isodow(item_date) = 5) AS fri_count,
       count(*) FILTER (WHERE isodow(item_date) = 6) AS sat_count,
       count(*) FILTER (WHERE isodow(item_date) = 7) AS sun_count
FROM lab GROUP BY label
