-- The attendance flow over all providers.
SELECT source, target, sum(value)::BIGINT AS value, (row_number() OVER (ORDER BY source, target))::INTEGER AS position
FROM attendance_flow_edges
GROUP BY source, target
