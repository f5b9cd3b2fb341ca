-- Streamed source marks once every row has arrived.
SELECT source_id, max(item_date) AS mark FROM news GROUP BY source_id
