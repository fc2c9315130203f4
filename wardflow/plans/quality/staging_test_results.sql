-- The failures of the four data tests.
SELECT *, failures = 0 AS passed
FROM (SELECT 'not_null_period' AS test_name, count(*) AS failures FROM cleaned_returns WHERE period IS NULL
      UNION ALL SELECT 'not_null_org_code', count(*) FROM cleaned_returns WHERE org_code IS NULL
      UNION ALL SELECT 'not_null_period_date', count(*) FROM cleaned_returns WHERE period_date IS NULL
      UNION ALL SELECT 'unique_period_org', count(*) FROM duplicate_returns)
