-- Each row, once, of the providers that have a row with attendances.
SELECT DISTINCT row_id, period, period_date, org_code, org_name, parent_org,
       emergency_admissions_type_1, emergency_admissions_type_2, emergency_admissions_other,
       emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other
           AS total_emergency_admissions,
       other_emergency_admissions,
       patients_waited_4_12hrs_dta AS admissions_waited_4_12hrs,
       patients_waited_12plus_hrs_dta AS admissions_waited_12plus_hrs
FROM cleaned_returns
QUALIFY max(attendances) OVER (PARTITION BY org_code) > 0
