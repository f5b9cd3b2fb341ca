-- One row per URL of each source-list version, with its position and name.
WITH lists AS (
  SELECT config_id, list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS urls FROM source_config
)
SELECT config_id, CAST(i - 1 AS INT) AS pos, urls[i] AS source_url,
       split_part(replace(replace(urls[i], 'https://', ''), 'www.', ''), '.', 1) AS source_name
FROM lists, LATERAL (SELECT unnest(range(1, len(urls) + 1)) AS i)
