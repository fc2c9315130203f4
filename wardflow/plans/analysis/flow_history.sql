-- The corrected admission flow of every month and region.
WITH edges AS (
    SELECT period_date, parent_org, booked AS source, type AS target, attendances AS value FROM newest_attendance_cells
    UNION ALL
    SELECT period_date, parent_org, type, unnest(['Emergency Admissions', 'Not admitted']),
           unnest([admitted, attended - admitted])
    FROM admissions_by_type
    UNION ALL
    SELECT period_date, parent_org, 'Emergency Admissions',
           unnest(['Waited 4-12 hrs', 'Waited > 12 hrs', 'Waited under 4 hrs']),
           unnest([patients_waited_4_12hrs_dta, patients_waited_12plus_hrs_dta,
                   emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other
                   - patients_waited_4_12hrs_dta - patients_waited_12plus_hrs_dta])
    FROM newest_versions WHERE has_ae_attendance_data
)
SELECT *, 100 * value / nullif(sum(value) OVER (PARTITION BY period_date, parent_org, source), 0) AS pct_of_source
FROM (SELECT period_date, parent_org, source, target, sum(value)::BIGINT AS value FROM edges GROUP BY ALL)
