-- The files whose header differs from that of their feed's previous file.
SELECT file_id, feed_id, period_date, previous_file_id,
       list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(previous, name)))) AS added,
       list_sort(list_distinct(list_filter(previous, lambda name: NOT list_contains(header, name)))) AS removed
FROM (
    SELECT file_id, feed_id, period_date, header,
           lag(header) OVER in_order AS previous, lag(file_id) OVER in_order AS previous_file_id
    FROM file_headers JOIN file_months USING (file_id, feed_id) JOIN landed_files USING (file_id, feed_id)
    WHERE header IS NOT NULL AND period_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY period_date, landed_at, file_id)
)
WHERE header != previous
