-- Six rows for each return of an active provider, with the row they came from.
SELECT row_id, period, period_date, org_code, org_name, parent_org, cell.*
FROM staged_returns, LATERAL (VALUES
    ('Type 1', 'unplanned', ae_attendances_type_1, attendances_over_4hrs_type_1),
    ('Type 1', 'booked', ae_attendances_booked_type_1, attendances_over_4hrs_booked_type_1),
    ('Type 2', 'unplanned', ae_attendances_type_2, attendances_over_4hrs_type_2),
    ('Type 2', 'booked', ae_attendances_booked_type_2, attendances_over_4hrs_booked_type_2),
    ('Other', 'unplanned', ae_attendances_other, attendances_over_4hrs_other),
    ('Other', 'booked', ae_attendances_booked_other, attendances_over_4hrs_booked_other)
) AS cell (type, booked, attendances, attendances_over_4hrs)
WHERE has_ae_attendance_data
