-- Articles dated after 2024-03-24 00:00:00, no upper bound.
SELECT item_id, item_date, source_id, categ_id FROM news WHERE item_date > TIMESTAMP '2024-03-24 00:00:00'
