-- The latest month's attendance flow per reported region, nulls as 0.
WITH cells AS (
SELECT period_date, parent_org, type, booked, coalesce(attended, 0) AS attended, coalesce(stayed_long, 0) AS stayed_long
FROM newest_versions, LATERAL (VALUES
    ('Type 1', 'unplanned', ae_attendances_type_1, attendances_over_4hrs_type_1),
    ('Type 1', 'booked', ae_attendances_booked_type_1, attendances_over_4hrs_booked_type_1),
    ('Type 2', 'unplanned', ae_attendances_type_2, attendances_over_4hrs_type_2),
    ('Type 2', 'booked', ae_attendances_booked_type_2, attendances_over_4hrs_booked_type_2),
    ('Other', 'unplanned', ae_attendances_other, attendances_over_4hrs_other),
    ('Other', 'booked', ae_attendances_booked_other, attendances_over_4hrs_booked_other)
) AS cell (type, booked, attended, stayed_long)
WHERE period_date = (SELECT max(period_date) FROM newest_versions)
)
SELECT period_date, parent_org, source, target, sum(value)::BIGINT AS value
FROM (SELECT *, unnest([booked, type, type]) AS source, unnest([type, 'Over 4 hrs', 'Within 4 hrs']) AS target,
             unnest([attended, stayed_long, attended - stayed_long]) AS value
      FROM cells)
GROUP BY ALL
