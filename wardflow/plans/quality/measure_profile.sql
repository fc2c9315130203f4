-- Statistics of each raw measure column per fiscal year.
SELECT fiscal_year, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT * FROM ae_returns JOIN (SELECT DISTINCT row_id, fiscal_year FROM cleaned_returns) USING (row_id))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('attendances|admissions|waited')))
GROUP BY ALL
