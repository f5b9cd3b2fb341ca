-- Categories regrouped by the exact-name mapping.
SELECT c.categ_id,
       CASE WHEN m.categ_name IS NOT NULL THEN m.categ_group_id ELSE c.categ_group_id END AS categ_group_id,
       c.categ_name
FROM categories c LEFT JOIN category_mapping m ON m.categ_name = c.categ_name
