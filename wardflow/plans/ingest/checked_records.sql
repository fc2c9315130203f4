-- Every record as text under its raw column, with the reason for which it is rejected, if any.
WITH mapped AS (
    SELECT file_id, line_no, feed_id, header, fields,
           nullif(fields[list_position(header, 'period')], '') AS period_label,
           nullif(fields[list_position(header, 'org code')], '') AS org_code,
           nullif(fields[list_position(header, 'parent org')], '') AS parent_org,
           nullif(fields[list_position(header, 'org name')], '') AS org_name,
           nullif(fields[list_position(header, 'a&e attendances type 1')], '') AS ae_attendances_type_1,
           nullif(fields[list_position(header, 'a&e attendances type 2')], '') AS ae_attendances_type_2,
           nullif(fields[list_position(header, 'a&e attendances other a&e department')], '')
               AS ae_attendances_other,
           nullif(fields[list_position(header, 'a&e attendances booked appointments type 1')], '')
               AS ae_attendances_booked_type_1,
           nullif(fields[list_position(header, 'a&e attendances booked appointments type 2')], '')
               AS ae_attendances_booked_type_2,
           nullif(fields[list_position(header, 'a&e attendances booked appointments other department')], '')
               AS ae_attendances_booked_other,
           nullif(fields[list_position(header, 'attendances over 4hrs type 1')], '')
               AS attendances_over_4hrs_type_1,
           nullif(fields[list_position(header, 'attendances over 4hrs type 2')], '')
               AS attendances_over_4hrs_type_2,
           nullif(fields[list_position(header, 'attendances over 4hrs other department')], '')
               AS attendances_over_4hrs_other,
           nullif(fields[list_position(header, 'attendances over 4hrs booked appointments type 1')], '')
               AS attendances_over_4hrs_booked_type_1,
           nullif(fields[list_position(header, 'attendances over 4hrs booked appointments type 2')], '')
               AS attendances_over_4hrs_booked_type_2,
           nullif(fields[list_position(header, 'attendances over 4hrs booked appointments other department')], '')
               AS attendances_over_4hrs_booked_other,
           nullif(fields[list_position(header, 'patients who have waited 4-12 hs from dta to admission')], '')
               AS patients_waited_4_12hrs_dta,
           nullif(fields[list_position(header, 'patients who have waited 12+ hrs from dta to admission')], '')
               AS patients_waited_12plus_hrs_dta,
           nullif(fields[list_position(header, 'emergency admissions via a&e - type 1')], '')
               AS emergency_admissions_type_1,
           nullif(fields[list_position(header, 'emergency admissions via a&e - type 2')], '')
               AS emergency_admissions_type_2,
           nullif(fields[list_position(header, 'emergency admissions via a&e - other a&e department')], '')
               AS emergency_admissions_other,
           nullif(fields[list_position(header, 'other emergency admissions')], '') AS other_emergency_admissions,
           nullif(fields[list_position(header, 'number of a&e attendances type 1')], '')
               AS legacy_ae_attendances_type_1,
           nullif(fields[list_position(header, 'number of a&e attendances type 2')], '')
               AS legacy_ae_attendances_type_2,
           nullif(fields[list_position(header, 'number of a&e attendances other a&e department')], '')
               AS legacy_ae_attendances_other,
           nullif(fields[list_position(header, 'number of attendances over 4hrs type 1')], '')
               AS legacy_attendances_over_4hrs_type_1,
           nullif(fields[list_position(header, 'number of attendances over 4hrs type 2')], '')
               AS legacy_attendances_over_4hrs_type_2,
           nullif(fields[list_position(header, 'number of attendances over 4hrs other a&e department')], '')
               AS legacy_attendances_over_4hrs_other
    FROM file_lines JOIN file_headers USING (file_id, feed_id)
    WHERE line_no > 1 AND line != ''
)
SELECT * EXCLUDE (header, fields, counts),
       CASE WHEN header IS NULL OR NOT list_has_all(header, ['period', 'org code']) THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) != len(header) THEN 'bad_fields'
            WHEN list_filter(counts, lambda text: NOT regexp_full_match(text, '-?[0-9]{1,18}')) != [] THEN 'bad_number'
       END AS reason
FROM (SELECT *, [*COLUMNS('attendances|admissions|waited')] AS counts FROM mapped)
