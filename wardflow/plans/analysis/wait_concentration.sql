-- How concentrated each month's waits over 12 hours are, from all pairs of providers.
WITH waiting AS (
    SELECT period_date, waited_12plus_hrs AS waits, sum(waits) OVER (PARTITION BY period_date) AS everyone,
           sum(waits) OVER (PARTITION BY period_date ORDER BY waits DESC, org_code) - waits AS ahead
    FROM provider_months
    WHERE admissions > 0 AND waited_12plus_hrs >= 0
), pairs AS (
    SELECT period_date, sum(abs(a.waits - b.waits)) / 2 AS differences
    FROM waiting AS a JOIN waiting AS b USING (period_date) GROUP BY ALL
)
SELECT period_date, count(*) AS providers, sum(waits)::BIGINT AS long_waits,
       count(*) FILTER (2 * ahead < everyone) AS providers_for_half,
       count(*) FILTER (5 * ahead < 4 * everyone) AS providers_for_80pct,
       max(differences) / (providers * long_waits) AS gini
FROM waiting JOIN pairs USING (period_date)
GROUP BY period_date
HAVING long_waits > 0
