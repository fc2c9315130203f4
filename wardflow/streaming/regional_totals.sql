-- The newest versions' admissions and waits per month and reported region.
SELECT period_date, parent_org, count(*) AS providers, sum(admissions)::BIGINT AS admissions,
       coalesce(sum(patients_waited_4_12hrs_dta), 0)::BIGINT AS waited_4_12hrs,
       coalesce(sum(patients_waited_12plus_hrs_dta), 0)::BIGINT AS waited_12plus_hrs
FROM newest_versions
GROUP BY ALL
