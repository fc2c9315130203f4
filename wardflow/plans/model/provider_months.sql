-- One row of figures per active provider and month.
SELECT org_code, period_date, fiscal_year, parent_org, attendances,
       coalesce(ae_attendances_booked_type_1, 0) + coalesce(ae_attendances_booked_type_2, 0)
           + coalesce(ae_attendances_booked_other, 0) AS booked_attendances,
       over_4hrs, admissions,
       coalesce(patients_waited_4_12hrs_dta, 0) AS waited_4_12hrs,
       coalesce(patients_waited_12plus_hrs_dta, 0) AS waited_12plus_hrs
FROM newest_versions
WHERE has_ae_attendance_data
