-- The staged table with one row per provider and month.
SELECT * EXCLUDE (attendances, over_4hrs, admissions, fiscal_year)
FROM newest_versions
