-- Each provider's flow from booking status to department type to admission and wait band.
WITH admitted AS (
    SELECT period_date, org, current_parent_org,
           MAP {'Type 1': sum(emergency_admissions_type_1), 'Type 2': sum(emergency_admissions_type_2),
                'Other': sum(emergency_admissions_other)} AS by_type,
           sum(total_emergency_admissions) AS everyone,
           sum(admissions_waited_4_12hrs) AS waited, sum(admissions_waited_12plus_hrs) AS waited_long
    FROM labelled_admissions SEMI JOIN latest_attendances USING (period_date)
    GROUP BY ALL
), attended AS (
    SELECT org, current_parent_org, type, sum(attendances) AS attendances FROM latest_attendances GROUP BY ALL
)
SELECT * FROM attendance_flow_edges WHERE source IN ('booked', 'unplanned')
UNION ALL
SELECT period_date, org, current_parent_org, type, unnest(['Emergency Admissions', 'Not admitted']),
       unnest([by_type[type], attendances - by_type[type]])::BIGINT
FROM admitted JOIN attended USING (org, current_parent_org)
UNION ALL
SELECT period_date, org, current_parent_org, 'Emergency Admissions',
       unnest(['Waited under 4 hrs', 'Waited 4-12 hrs', 'Waited > 12 hrs']),
       unnest([everyone - waited - waited_long, waited, waited_long])::BIGINT
FROM admitted
