-- The admission flow over all providers, as published and as corrected.
SELECT source, target, sum(published.value)::BIGINT AS value, sum(balanced.value)::BIGINT AS balanced_value,
       (row_number() OVER (ORDER BY source, target))::INTEGER AS position
FROM published_flow_edges AS published
JOIN balanced_flow_edges AS balanced USING (org, current_parent_org, source, target)
GROUP BY source, target
