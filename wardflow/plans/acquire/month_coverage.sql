-- The files of each month of the selected fiscal years.
SELECT feed_id, expected.fiscal_year, period_date, count(file_name) AS file_count,
       coalesce(list(file_name ORDER BY file_name) FILTER (file_name IS NOT NULL), []) AS file_names,
       CASE file_count WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicate' END AS status
FROM (SELECT feed_id, fiscal_year, (make_date(fiscal_year, 4, 1) + to_months(step::INTEGER))::DATE AS period_date
      FROM selected_years, range(12) AS steps (step)) AS expected
LEFT JOIN file_months USING (feed_id, period_date)
GROUP BY feed_id, expected.fiscal_year, period_date
