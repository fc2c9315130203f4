-- The staged table.
SELECT * EXCLUDE (attendances, over_4hrs, admissions, fiscal_year)
FROM flagged_returns
