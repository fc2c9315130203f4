-- The admissions dataset.
SELECT fact.*, dim.org_code AS org_code__1, current_parent_org, current_org_name, org
FROM admissions_fact AS fact JOIN labelled_providers AS dim ON dim.org_code = fact.org_code
