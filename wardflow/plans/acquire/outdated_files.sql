-- The landed files that differ from the newest answer for their name.
WITH published AS (
    SELECT feed_id, string_split(url, '/')[-1] AS file_name, url, fetched_at, coalesce(csv_text, '') AS body
    FROM site_files
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_name ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT file_id, feed_id, file_name, url AS csv_url, landed_at, fetched_at,
       strlen(csv_text) AS landed_bytes, strlen(body) AS published_bytes
FROM landed_files JOIN published USING (feed_id, file_name)
WHERE suffix(file_name, '.csv')
  AND rtrim(regexp_replace(csv_text, '^\x{FEFF}|\r(\n)', '\1', 'g'), chr(10))
      != rtrim(regexp_replace(body, '^\x{FEFF}|\r(\n)', '\1', 'g'), chr(10))
