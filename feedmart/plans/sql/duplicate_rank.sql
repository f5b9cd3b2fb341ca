-- Rank of each id among rows sharing its URL and date.
SELECT n.item_id,
       CASE WHEN n.item_url IS NULL THEN NULL ELSE
         (SELECT count(*) FROM news m WHERE m.item_url = n.item_url AND m.item_date = n.item_date AND m.item_id <= n.item_id) END AS dup_rank,
       CASE WHEN n.item_url IS NULL THEN NULL ELSE
         (SELECT count(*) FROM news m WHERE m.item_url = n.item_url AND m.item_date = n.item_date) END AS group_size
FROM news n
