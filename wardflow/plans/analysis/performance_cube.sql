-- Monthly four-hour performance for every subset of region, type and booking status.
SELECT *, 100 * (attendances - over_4hrs) / nullif(attendances, 0) AS pct_within_4hrs
FROM (SELECT period_date, grouping(parent_org, type, booked)::INTEGER AS level, parent_org, type, booked,
             sum(attendances)::BIGINT AS attendances, sum(attendances_over_4hrs)::BIGINT AS over_4hrs
      FROM newest_attendance_cells
      WHERE attendances IS NOT NULL AND attendances_over_4hrs IS NOT NULL
      GROUP BY period_date, CUBE (parent_org, type, booked))
