-- The rows that staging keeps, with the row totals that other specs use.
SELECT *,
       coalesce(ae_attendances_type_1, 0) + coalesce(ae_attendances_type_2, 0)
           + coalesce(ae_attendances_other, 0) + coalesce(ae_attendances_booked_type_1, 0)
           + coalesce(ae_attendances_booked_type_2, 0) + coalesce(ae_attendances_booked_other, 0) AS attendances,
       coalesce(attendances_over_4hrs_type_1, 0) + coalesce(attendances_over_4hrs_type_2, 0)
           + coalesce(attendances_over_4hrs_other, 0) + coalesce(attendances_over_4hrs_booked_type_1, 0)
           + coalesce(attendances_over_4hrs_booked_type_2, 0) + coalesce(attendances_over_4hrs_booked_other, 0)
           AS over_4hrs,
       coalesce(emergency_admissions_type_1, 0) + coalesce(emergency_admissions_type_2, 0)
           + coalesce(emergency_admissions_other, 0) AS admissions,
       year(period_date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year
FROM filled_returns
WHERE upper(trim(org_code, ' ')) != 'TOTAL' AND (period IS NULL OR period_date IS NOT NULL)
