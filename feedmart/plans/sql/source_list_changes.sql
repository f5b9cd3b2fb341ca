-- URLs each version adds or removes against the version before it.
WITH v AS (
  SELECT config_id, set_at, row_number() OVER (ORDER BY set_at, config_id) AS k FROM source_config
),
u AS (
  SELECT DISTINCT c.config_id, x AS source_url
  FROM source_config c, LATERAL (SELECT unnest(regexp_split_to_array(c.text, '[ \t\r\n]+')) AS x)
  WHERE x <> ''
),
pairs AS (SELECT cur.config_id AS cur_id, prev.config_id AS prev_id FROM v cur JOIN v prev ON prev.k = cur.k - 1)
SELECT p.cur_id AS config_id, u.source_url, 'added' AS change FROM pairs p JOIN u ON u.config_id = p.cur_id
WHERE NOT EXISTS (SELECT 1 FROM u o WHERE o.config_id = p.prev_id AND o.source_url = u.source_url)
UNION ALL
SELECT p.cur_id, u.source_url, 'removed' FROM pairs p JOIN u ON u.config_id = p.prev_id
WHERE NOT EXISTS (SELECT 1 FROM u o WHERE o.config_id = p.cur_id AND o.source_url = u.source_url)
