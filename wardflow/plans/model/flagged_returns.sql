-- The cleaned rows, with whether their provider has ever had attendances.
SELECT *, sum(attendances) OVER (PARTITION BY org_code) > 0 AS has_ae_attendance_data
FROM cleaned_returns
