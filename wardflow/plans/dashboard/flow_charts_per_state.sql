-- Both flow charts for each saved state, by testing every state against every edge.
SELECT state_id, chart, source, target, sum(value)::BIGINT AS value
FROM (SELECT 'attendance' AS chart, * FROM attendance_flow_edges
      UNION ALL
      SELECT 'admission', * FROM published_flow_edges), dashboard_states
WHERE (coalesce(len(regions), 0) = 0 OR list_contains(regions, current_parent_org))
  AND (coalesce(len(trusts), 0) = 0 OR list_contains(trusts, org))
  AND period_date >= coalesce(from_date, '-infinity') AND period_date < coalesce(until_date, 'infinity')
  AND (picked_in IN ('admissions', 'percentages') AND period_date != picked_month) IS NOT TRUE
GROUP BY ALL
