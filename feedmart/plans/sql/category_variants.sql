-- Categories whose name differs from another category's only in case and white space.
WITH named AS (
  SELECT categ_id, categ_name,
         regexp_replace(regexp_replace(lower(categ_name), '\s+', ' ', 'g'), '^ | $', '', 'g') AS normalized_name
  FROM categories WHERE categ_name IS NOT NULL
)
SELECT a.normalized_name, a.categ_id, a.categ_name,
       (SELECT count(*) FROM news n WHERE n.categ_id = a.categ_id) AS articles
FROM named a
WHERE EXISTS (SELECT 1 FROM named b WHERE b.normalized_name = a.normalized_name AND b.categ_name <> a.categ_name)
