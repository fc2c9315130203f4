-- The admissions fact rows of each provider and month, before and after the rows that landed from 2026 on.
WITH flagged AS (
    SELECT *, landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_old,
           sum(attendances) FILTER (is_old) OVER (PARTITION BY org_code) > 0 AS was_active
    FROM flagged_returns
)
SELECT org_code, period_date,
       count(*) FILTER (is_old AND was_active) AS rows_before,
       count(*) FILTER (has_ae_attendance_data) AS rows_after,
       (sum(emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other)
           FILTER (has_ae_attendance_data))::BIGINT AS admissions_after,
       if(was_active != has_ae_attendance_data, 'activity_changed', 'new_rows') AS cause
FROM flagged
GROUP BY ALL
HAVING rows_before != rows_after
