-- The period and provider pairs with more than one row.
SELECT period, org_code, count(*) AS row_count
FROM cleaned_returns
GROUP BY ALL
HAVING row_count > 1
