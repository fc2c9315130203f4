-- The raw table.
SELECT file_id, line_no, feed_id, period_label, org_code, parent_org, org_name,
       try_cast(COLUMNS('attendances|admissions|waited') AS BIGINT)
FROM checked_records
WHERE reason IS NULL
