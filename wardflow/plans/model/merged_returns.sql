-- The newest returns after the landed files have been merged into them.
WITH offers AS (
    SELECT *, true AS is_stored FROM newest_versions
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM cleaned_file_rows WHERE period_date IS NOT NULL
)
SELECT org_code, period_date,
       CASE WHEN NOT bool_or(is_stored) OVER same_key THEN 'inserted' WHEN NOT is_stored THEN 'updated'
            WHEN count(*) OVER same_key > 1 THEN 'stale' ELSE 'untouched' END AS action,
       landed_at, parent_org, org_name, ae_attendances_type_1, ae_attendances_type_2, ae_attendances_other,
       ae_attendances_booked_type_1, ae_attendances_booked_type_2, ae_attendances_booked_other,
       attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other,
       attendances_over_4hrs_booked_type_1, attendances_over_4hrs_booked_type_2,
       attendances_over_4hrs_booked_other, patients_waited_4_12hrs_dta, patients_waited_12plus_hrs_dta,
       emergency_admissions_type_1, emergency_admissions_type_2, emergency_admissions_other,
       other_emergency_admissions
FROM offers
WINDOW same_key AS (PARTITION BY org_code, period_date)
QUALIFY row_number() OVER (same_key ORDER BY landed_at DESC, is_stored DESC, file_id DESC, line_no DESC) = 1
