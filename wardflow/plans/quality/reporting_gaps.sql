-- The months between two of a provider's returns that have none.
SELECT org_code, (period_date + INTERVAL 1 MONTH)::DATE AS gap_start, (next_date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', period_date, next_date) - 1)::INTEGER AS months_missing, parent_org
FROM (SELECT *, lead(period_date) OVER (PARTITION BY org_code ORDER BY period_date) AS next_date FROM newest_versions)
WHERE months_missing > 0
