-- Runs of three or more months with over a quarter of patients staying over four hours.
SELECT org_code, min(period_date) AS first_month, max(period_date) AS last_month, count(*)::INTEGER AS months,
       sum(attendances)::BIGINT AS attendances, sum(over_4hrs)::BIGINT AS over_4hrs,
       max(period_date) = (SELECT max(period_date) FROM provider_months) AS ongoing
FROM (SELECT *,
             period_date - to_months((row_number() OVER (PARTITION BY org_code ORDER BY period_date))::INTEGER) AS run
      FROM provider_months WHERE attendances > 0 AND 4 * over_4hrs > attendances)
GROUP BY org_code, run
HAVING months >= 3
