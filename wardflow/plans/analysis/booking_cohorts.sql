-- The booked share of attendances by first booking month and months since.
SELECT cohort_month, date_diff('month', cohort_month, period_date)::INTEGER AS months_since, count(*) AS providers,
       count(*) FILTER (booked_attendances > 0) AS still_booking,
       100 * sum(booked_attendances) / nullif(sum(attendances), 0) AS pct_booked
FROM provider_months
JOIN (SELECT org_code, min(period_date) AS cohort_month FROM provider_months WHERE booked_attendances > 0 GROUP BY ALL)
    USING (org_code)
WHERE period_date >= cohort_month
GROUP BY ALL
