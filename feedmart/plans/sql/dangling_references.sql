-- Ids that refer to no row.
SELECT 'source' AS kind, source_id AS ref_id, count(*) AS refs FROM news n
WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.source_id = n.source_id) GROUP BY source_id
UNION ALL
SELECT 'category', categ_id, count(*) FROM news n
WHERE categ_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.categ_id = n.categ_id) GROUP BY categ_id
UNION ALL
SELECT 'group', categ_group_id, count(*) FROM categories c
WHERE categ_group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_groups g WHERE g.categ_group_id = c.categ_group_id)
GROUP BY categ_group_id
