-- Column report of the five store tables.
SELECT * FROM (VALUES
  ('news', 'item_id', 1, 'bigint', false), ('news', 'item_date', 2, 'timestamp_ntz', false),
  ('news', 'item_title', 3, 'string', true), ('news', 'item_url', 4, 'string', true),
  ('news', 'item_description', 5, 'string', true), ('news', 'source_id', 6, 'bigint', false),
  ('news', 'categ_id', 7, 'bigint', true), ('news', 'author_id', 8, 'bigint', true),
  ('sources', 'source_id', 1, 'bigint', false), ('sources', 'source_url', 2, 'string', true),
  ('sources', 'source_name', 3, 'string', true),
  ('categories', 'categ_id', 1, 'bigint', false), ('categories', 'categ_group_id', 2, 'bigint', true),
  ('categories', 'categ_name', 3, 'string', true),
  ('category_groups', 'categ_group_id', 1, 'bigint', false), ('category_groups', 'categ_group_name', 2, 'string', true),
  ('authors', 'author_id', 1, 'bigint', false), ('authors', 'author_name', 2, 'string', true)
) AS t(table_name, column_name, ordinal, data_type, nullable)
