-- Each newest return's attendances and admissions per department type.
SELECT org_code, period_date, cell.parent_org, type, sum(cell.attendances) AS attended,
       CASE type WHEN 'Type 1' THEN emergency_admissions_type_1 WHEN 'Type 2' THEN emergency_admissions_type_2
                 ELSE emergency_admissions_other END AS admitted
FROM newest_attendance_cells AS cell JOIN newest_versions USING (org_code, period_date)
GROUP BY ALL
