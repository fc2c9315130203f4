-- The newest successful capture of each page.
SELECT feed_id, url, html
FROM site_pages
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY feed_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1
