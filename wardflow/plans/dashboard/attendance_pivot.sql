-- Attendances per month and current region, with a column per department type and booking status.
SELECT period_date, current_parent_org,
       (sum(attendances) FILTER (type = 'Type 1' AND booked = 'unplanned'))::BIGINT AS type_1_unplanned,
       (sum(attendances) FILTER (type = 'Type 1' AND booked = 'booked'))::BIGINT AS type_1_booked,
       (sum(attendances) FILTER (type = 'Type 2' AND booked = 'unplanned'))::BIGINT AS type_2_unplanned,
       (sum(attendances) FILTER (type = 'Type 2' AND booked = 'booked'))::BIGINT AS type_2_booked,
       (sum(attendances) FILTER (type = 'Other' AND booked = 'unplanned'))::BIGINT AS other_unplanned,
       (sum(attendances) FILTER (type = 'Other' AND booked = 'booked'))::BIGINT AS other_booked
FROM attendances_fact JOIN provider_dimension USING (org_code)
WHERE period_date IS NOT NULL
GROUP BY ALL
