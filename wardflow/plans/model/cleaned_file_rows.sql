-- The loaded records of the landed files that staging keeps.
WITH filled AS (
SELECT file_id, line_no, feed_id, landed_at, period_label AS period, org_code, parent_org, org_name,
       coalesce(ae_attendances_type_1, legacy_ae_attendances_type_1) AS ae_attendances_type_1,
       coalesce(ae_attendances_type_2, legacy_ae_attendances_type_2) AS ae_attendances_type_2,
       coalesce(ae_attendances_other, legacy_ae_attendances_other) AS ae_attendances_other,
       ae_attendances_booked_type_1, ae_attendances_booked_type_2, ae_attendances_booked_other,
       coalesce(attendances_over_4hrs_type_1, legacy_attendances_over_4hrs_type_1) AS attendances_over_4hrs_type_1,
       coalesce(attendances_over_4hrs_type_2, legacy_attendances_over_4hrs_type_2) AS attendances_over_4hrs_type_2,
       coalesce(attendances_over_4hrs_other, legacy_attendances_over_4hrs_other) AS attendances_over_4hrs_other,
       attendances_over_4hrs_booked_type_1, attendances_over_4hrs_booked_type_2,
       attendances_over_4hrs_booked_other, patients_waited_4_12hrs_dta, patients_waited_12plus_hrs_dta,
       emergency_admissions_type_1, emergency_admissions_type_2, emergency_admissions_other,
       other_emergency_admissions,
       CASE WHEN regexp_full_match(split_part(period_label, '-', 3), '[1-9][0-9]{3}') THEN make_date(
           try_cast(split_part(period_label, '-', 3) AS INTEGER),
           list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                          'september', 'october', 'november', 'december'],
                         lower(split_part(period_label, '-', 2))),
           1) END AS period_date
FROM accepted_records JOIN landed_files USING (file_id, feed_id)
)
SELECT *,
       list_sum([ae_attendances_type_1, ae_attendances_type_2, ae_attendances_other,
       ae_attendances_booked_type_1, ae_attendances_booked_type_2, ae_attendances_booked_other]) AS attendances,
       list_sum([attendances_over_4hrs_type_1, attendances_over_4hrs_type_2, attendances_over_4hrs_other,
       attendances_over_4hrs_booked_type_1, attendances_over_4hrs_booked_type_2,
       attendances_over_4hrs_booked_other]) AS over_4hrs
FROM filled
WHERE upper(trim(org_code, ' ')) != 'TOTAL' AND (period IS NULL OR period_date IS NOT NULL)
