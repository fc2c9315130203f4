-- Each landed file's loaded and rejected records.
SELECT f.file_id, f.feed_id, file_name, count(line_no) - count(reason) AS loaded,
       count(*) FILTER (reason = 'bad_header') AS bad_header,
       count(*) FILTER (reason = 'bad_fields') AS bad_fields,
       count(*) FILTER (reason = 'bad_number') AS bad_number,
       CASE WHEN NOT suffix(file_name, '.csv') THEN 'skipped' WHEN count(line_no) = 0 THEN 'empty'
            WHEN loaded = 0 THEN 'rejected' WHEN count(reason) > 0 THEN 'partial' ELSE 'complete' END AS status
FROM landed_files AS f LEFT JOIN checked_records USING (file_id)
GROUP BY f.file_id, f.feed_id, file_name
