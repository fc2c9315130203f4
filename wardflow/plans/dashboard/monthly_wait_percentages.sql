-- The share of each month's admissions in each wait band.
SELECT period_date,
       100 * sum(admissions_waited_4_12hrs) / nullif(sum(total_emergency_admissions), 0) AS pct_4_12hrs,
       100 * sum(admissions_waited_12plus_hrs) / nullif(sum(total_emergency_admissions), 0) AS pct_12plus_hrs
FROM labelled_admissions
WHERE period_date IS NOT NULL
GROUP BY ALL
ORDER BY pct_4_12hrs DESC NULLS LAST, period_date
LIMIT 10000
