-- The rules that each return's counts break.
SELECT DISTINCT row_id, rule, org_code, period_date
FROM (
    SELECT row_id, org_code, period_date,
           list_min([*COLUMNS('attendances_|emergency_admissions|waited')]) < 0 AS negative_count,
           attendances_over_4hrs_type_1 > ae_attendances_type_1
           OR attendances_over_4hrs_booked_type_1 > ae_attendances_booked_type_1
           OR attendances_over_4hrs_type_2 > ae_attendances_type_2
           OR attendances_over_4hrs_booked_type_2 > ae_attendances_booked_type_2
           OR attendances_over_4hrs_other > ae_attendances_other
           OR attendances_over_4hrs_booked_other > ae_attendances_booked_other AS over_4hrs_exceeds_attendances,
           coalesce(patients_waited_4_12hrs_dta, 0) + coalesce(patients_waited_12plus_hrs_dta, 0) > admissions
               AS waits_exceed_admissions,
           admissions > attendances AS admissions_exceed_attendances
    FROM cleaned_returns
) UNPIVOT (broken FOR rule IN (COLUMNS('negative|exceed')))
WHERE broken
