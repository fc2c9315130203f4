-- The share of attendances that end in admission.
SELECT period_date, current_parent_org, type, count(*) AS providers, sum(attended)::BIGINT AS attendances,
       sum(admitted)::BIGINT AS admissions, 100 * sum(admitted) / sum(attended) AS pct_admitted
FROM admissions_by_type JOIN provider_dimension USING (org_code)
WHERE attended > 0 AND admitted IS NOT NULL
GROUP BY ALL
