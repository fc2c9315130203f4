-- Each provider's flow from booking status to department type to four-hour outcome.
SELECT period_date, org, current_parent_org, booked AS source, type AS target, sum(attendances)::BIGINT AS value
FROM latest_attendances GROUP BY ALL
UNION ALL
SELECT period_date, org, current_parent_org, type, 'Over 4 hrs', sum(attendances_over_4hrs)::BIGINT
FROM latest_attendances GROUP BY ALL
UNION ALL
SELECT period_date, org, current_parent_org, type, 'Within 4 hrs',
       (sum(attendances) - sum(attendances_over_4hrs))::BIGINT
FROM latest_attendances GROUP BY ALL
