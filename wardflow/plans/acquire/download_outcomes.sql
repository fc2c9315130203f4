-- The linked files that have not landed, and what fetching each gives.
WITH wanted AS (
    SELECT feed_id, file_name, fiscal_year, csv_url
    FROM csv_links JOIN selected_years USING (feed_id, page_url)
    ANTI JOIN file_months USING (feed_id, file_name)
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_name ORDER BY fiscal_year, link_no DESC) = 1
), bodies AS (
    SELECT feed_id, url AS csv_url, coalesce(csv_text, '') AS body
    FROM site_files
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY feed_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT wanted.*, if(body IS NULL, 'failed', 'downloaded') AS outcome, strlen(body) AS size_bytes, sha256(body) AS sha256
FROM wanted LEFT JOIN bodies USING (feed_id, csv_url)
