-- Each provider's last twelve months and fiscal year to date.
WITH pairs AS (
    SELECT org_code, own.period_date, date_diff('month', other.period_date, own.period_date) AS age,
           own.fiscal_year = other.fiscal_year AS same_year, other.attendances, other.admissions, other.over_4hrs
    FROM provider_months AS own JOIN provider_months AS other USING (org_code)
    WHERE age BETWEEN 0 AND 12
)
SELECT org_code, period_date, (count(*) FILTER (age < 12))::INTEGER AS months_12m,
       (sum(attendances) FILTER (age < 12))::BIGINT AS attendances_12m,
       (sum(admissions) FILTER (age < 12))::BIGINT AS admissions_12m,
       100 * sum(attendances - over_4hrs) FILTER (age < 12) / nullif(attendances_12m, 0) AS pct_within_4hrs_12m,
       (sum(attendances) FILTER (same_year))::BIGINT AS attendances_fytd,
       max(attendances) FILTER (age = 12) AS attendances_year_before
FROM pairs
GROUP BY org_code, period_date
