-- Admissions and waits per month.
SELECT period_date, sum(total_emergency_admissions)::BIGINT AS admissions,
       sum(admissions_waited_4_12hrs)::BIGINT AS waited_4_12hrs,
       sum(admissions_waited_12plus_hrs)::BIGINT AS waited_12plus_hrs
FROM labelled_admissions
WHERE period_date IS NOT NULL
GROUP BY ALL
ORDER BY admissions DESC NULLS LAST, period_date
LIMIT 10000
