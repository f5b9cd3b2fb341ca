-- Report measures per source id found in sources or news.
WITH ids AS (SELECT source_id FROM sources UNION SELECT source_id FROM news),
daily AS (SELECT source_id, CAST(item_date AS DATE) AS d, count(*) AS cnt FROM news GROUP BY 1, 2),
peak AS (SELECT source_id, arg_max(d, cnt * 100000 + (d - DATE '1900-01-01')) AS max_date FROM daily GROUP BY 1),
agg AS (
  SELECT source_id, count(*) AS total_count,
         count(*) FILTER (WHERE item_date > TIMESTAMP '2024-03-24 00:00:00') AS total_count_24,
         count(*) // count(DISTINCT CAST(item_date AS DATE)) AS avg_count,
         max(item_date) AS mark,
         count(*) FILTER (WHERE isodow(item_date) = 1) AS mon_count,
         count(*) FILTER (WHERE isodow(item_date) = 2) AS tue_count,
         count(*) FILTER (WHERE isodow(item_date) = 3) AS wed_count,
         count(*) FILTER (WHERE isodow(item_date) = 4) AS thu_count,
         count(*) FILTER (WHERE isodow(item_date) = 5) AS fri_count,
         count(*) FILTER (WHERE isodow(item_date) = 6) AS sat_count,
         count(*) FILTER (WHERE isodow(item_date) = 7) AS sun_count
  FROM news GROUP BY source_id
)
SELECT i.source_id, s.source_name, coalesce(a.total_count, 0) AS total_count,
       coalesce(a.total_count_24, 0) AS total_count_24, a.avg_count, p.max_date, a.mark,
       coalesce(a.mon_count, 0) AS mon_count, coalesce(a.tue_count, 0) AS tue_count,
       coalesce(a.wed_count, 0) AS wed_count, coalesce(a.thu_count, 0) AS thu_count,
       coalesce(a.fri_count, 0) AS fri_count, coalesce(a.sat_count, 0) AS sat_count,
       coalesce(a.sun_count, 0) AS sun_count
FROM ids i LEFT JOIN sources s ON s.source_id = i.source_id
LEFT JOIN agg a ON a.source_id = i.source_id LEFT JOIN peak p ON p.source_id = i.source_id
