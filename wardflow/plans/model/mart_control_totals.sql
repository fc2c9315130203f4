-- What the facts built from the raw table add up to, per month and current region.
WITH admitted AS (
    SELECT period_date, current_parent_org, count(DISTINCT org_code) AS providers, count(*) AS fact_rows,
           sum(total_emergency_admissions)::BIGINT AS admissions
    FROM admissions_fact JOIN provider_dimension USING (org_code)
    GROUP BY ALL
), attended AS (
    SELECT period_date, current_parent_org, sum(attendances)::BIGINT AS attendances,
           sum(attendances_over_4hrs)::BIGINT AS over_4hrs
    FROM attendances_fact JOIN provider_dimension USING (org_code)
    GROUP BY ALL
)
SELECT admitted.*, attendances, over_4hrs
FROM admitted JOIN attended
    ON admitted.period_date IS NOT DISTINCT FROM attended.period_date
    AND admitted.current_parent_org = attended.current_parent_org
