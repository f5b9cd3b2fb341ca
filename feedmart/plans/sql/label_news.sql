-- Each article with its category's stored group id and its report label.
SELECT n.item_id, n.categ_id, c.categ_group_id,
       CASE WHEN g.categ_group_name IS NOT NULL THEN g.categ_group_name ELSE c.categ_name END AS categ_name
FROM news n
LEFT JOIN categories c ON n.categ_id = c.categ_id
LEFT JOIN category_groups g ON c.categ_group_id = g.categ_group_id
