-- The admission flow with its faults, which come from joining the two facts row by row.
SELECT * FROM balanced_flow_edges WHERE target != 'Not admitted'
UNION ALL
SELECT period_date, org, current_parent_org, type, 'Not admitted',
       (sum(attendances) - sum(if(type = 'Type 1', emergency_admissions_type_1, emergency_admissions_type_2)))::BIGINT
FROM latest_attendances JOIN admissions_fact USING (org_code, period_date)
GROUP BY ALL
