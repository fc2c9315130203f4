-- The dimension with each provider's display label.
SELECT *, concat(current_org_name, '[', org_code, ']') AS org
FROM provider_dimension
