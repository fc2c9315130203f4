-- The attendances fact's latest month, labelled.
SELECT *
FROM attendances_fact JOIN labelled_providers USING (org_code)
WHERE period_date = (SELECT max(period_date) FROM attendances_fact)
