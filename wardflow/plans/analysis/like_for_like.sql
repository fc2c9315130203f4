-- Each region's growth over the year on the providers with attendances in both months.
SELECT later.period_date, later.parent_org, count(*) AS providers, sum(later.attendances)::BIGINT AS attendances,
       sum(earlier.attendances)::BIGINT AS attendances_before,
       100 * sum(later.attendances - earlier.attendances) / sum(earlier.attendances) AS attendance_growth_pct,
       100 * sum(later.admissions - earlier.admissions) / nullif(sum(earlier.admissions), 0) AS admission_growth_pct
FROM provider_months AS later JOIN provider_months AS earlier
    ON earlier.org_code = later.org_code AND earlier.period_date = later.period_date - INTERVAL 12 MONTH
WHERE later.attendances > 0 AND earlier.attendances > 0
GROUP BY ALL
