-- Each fetched URL with the highest source id registered under exactly that URL.
SELECT u.source_url, (SELECT max(s.source_id) FROM sources s WHERE s.source_url = u.source_url) AS source_id
FROM (SELECT DISTINCT source_url FROM feed_bodies) u
