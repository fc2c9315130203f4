-- The five providers with the most waits over 12 hours in each region and month.
SELECT parent_org, period_date,
       (row_number() OVER (peers ORDER BY waited_12plus_hrs DESC, org_code))::INTEGER AS position,
       org_code, waited_12plus_hrs, 100 * waited_12plus_hrs / sum(waited_12plus_hrs) OVER peers AS pct_of_region
FROM provider_months
WHERE waited_12plus_hrs > 0
WINDOW peers AS (PARTITION BY parent_org, period_date)
QUALIFY position <= 5
