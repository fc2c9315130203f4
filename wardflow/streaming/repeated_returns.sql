-- The providers and months with more than one version.
SELECT org_code, period_date, count(DISTINCT row_id) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT [*COLUMNS('attendances_|emergency_admissions|waited')]) > 1 AS conflicting
FROM cleaned_returns
WHERE period_date IS NOT NULL
GROUP BY ALL
HAVING versions > 1
