-- The monthly files that have the content of an earlier file of their feed.
SELECT file_id, feed_id, file_name, period_date,
       first(file_id) OVER same_content AS original_file_id, first(file_name) OVER same_content AS original_file_name
FROM file_months JOIN landed_files USING (file_id, feed_id, file_name)
WHERE period_date IS NOT NULL
WINDOW same_content AS (
    PARTITION BY feed_id, rtrim(regexp_replace(csv_text, '^\x{FEFF}|\r(\n)', '\1', 'g'), chr(10))
    ORDER BY landed_at, file_id)
QUALIFY file_id != original_file_id
