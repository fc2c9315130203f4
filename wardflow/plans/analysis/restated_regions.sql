-- Activity by reported and by current region.
SELECT fiscal_year, parent_org, current_parent_org,
       CASE WHEN current_parent_org = 'No current assignment' THEN 'unassigned'
            WHEN current_parent_org = parent_org THEN 'same' ELSE 'moved' END AS kind,
       count(DISTINCT org_code) AS providers,
       sum(attendances)::BIGINT AS attendances, sum(admissions)::BIGINT AS admissions
FROM provider_months JOIN provider_dimension USING (org_code)
GROUP BY ALL
