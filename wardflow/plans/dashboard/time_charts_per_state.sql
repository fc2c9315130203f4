-- Both time charts for each saved state, by testing every state against every row.
WITH summed AS (
SELECT state_id, period_date, coalesce(if(period_date != picked_month, picked_in, NULL), '') AS picked_elsewhere_in,
       sum(total_emergency_admissions)::BIGINT AS everyone, sum(admissions_waited_4_12hrs)::BIGINT AS waited,
       sum(admissions_waited_12plus_hrs)::BIGINT AS waited_long
FROM labelled_admissions, dashboard_states
WHERE (coalesce(len(regions), 0) = 0 OR list_contains(regions, current_parent_org))
  AND (coalesce(len(trusts), 0) = 0 OR list_contains(trusts, org))
  AND period_date >= coalesce(from_date, '-infinity') AND period_date < coalesce(until_date, 'infinity')
GROUP BY ALL
)
SELECT state_id, period_date,
       if(picked_elsewhere_in = 'percentages', NULL, everyone) AS admissions,
       if(picked_elsewhere_in = 'percentages', NULL, waited) AS waited_4_12hrs,
       if(picked_elsewhere_in = 'percentages', NULL, waited_long) AS waited_12plus_hrs,
       if(picked_elsewhere_in = 'admissions', NULL, 100 * waited / nullif(everyone, 0)) AS pct_4_12hrs,
       if(picked_elsewhere_in = 'admissions', NULL, 100 * waited_long / nullif(everyone, 0)) AS pct_12plus_hrs
FROM summed
