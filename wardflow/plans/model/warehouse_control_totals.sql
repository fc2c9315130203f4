-- What the facts built from the landed files add up to, per month and current region.
WITH regions AS (
    SELECT org_code,
           coalesce(if(period_date = max(period_date) OVER (), parent_org, NULL), 'No current assignment')
               AS current_parent_org
    FROM cleaned_file_rows
    QUALIFY sum(attendances) OVER (PARTITION BY org_code) > 0 AND row_number() OVER (
        PARTITION BY org_code ORDER BY period_date DESC NULLS LAST, landed_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT period_date, current_parent_org, count(DISTINCT org_code) AS providers, count(*) AS fact_rows,
       sum(emergency_admissions_type_1 + emergency_admissions_type_2 + emergency_admissions_other)::BIGINT
           AS admissions,
       sum(attendances)::BIGINT AS attendances, sum(over_4hrs)::BIGINT AS over_4hrs
FROM cleaned_file_rows JOIN regions USING (org_code)
GROUP BY ALL
