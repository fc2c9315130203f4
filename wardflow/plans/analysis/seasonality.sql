-- Each calendar month against the provider's mean, over its complete fiscal years.
WITH complete AS (
    SELECT org_code, fiscal_year FROM provider_months WHERE attendances > 0 GROUP BY ALL HAVING count(*) = 12
)
SELECT org_code, month(period_date)::INTEGER AS calendar_month, count(*)::INTEGER AS years,
       12 * sum(attendances) / sum(sum(attendances)) OVER (PARTITION BY org_code) AS attendance_index,
       12 * sum(admissions) / nullif(sum(sum(admissions)) OVER (PARTITION BY org_code), 0) AS admission_index
FROM provider_months JOIN complete USING (org_code, fiscal_year)
GROUP BY org_code, calendar_month
HAVING years >= 2
