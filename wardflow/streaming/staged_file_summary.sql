-- Files, rows, attendances and admissions of the landed files, per feed and month.
SELECT feed_id, period_date, count(DISTINCT file_id) AS files, count(*) AS staged_rows,
       coalesce(sum(attendances), 0)::BIGINT AS attendances,
       coalesce(sum(list_sum([*COLUMNS('^emergency_admissions_')])), 0)::BIGINT AS admissions
FROM cleaned_file_rows
GROUP BY ALL
