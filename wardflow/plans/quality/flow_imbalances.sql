-- The inner nodes of each provider's admission flow whose inflow and outflow differ.
SELECT variant, org, current_parent_org, node,
       coalesce(sum(value) FILTER (target = node), 0)::BIGINT AS inflow,
       coalesce(sum(value) FILTER (source = node), 0)::BIGINT AS outflow
FROM (SELECT 'published' AS variant, * FROM published_flow_edges
      UNION ALL
      SELECT 'balanced', * FROM balanced_flow_edges),
     (VALUES ('Type 1'), ('Type 2'), ('Other'), ('Emergency Admissions')) AS nodes (node)
GROUP BY ALL
HAVING inflow != outflow
