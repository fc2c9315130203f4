-- For each month, the providers that report, start, resume, pause and stop.
WITH providers AS (
    SELECT list(period_date) AS months, min(period_date) AS first_month, max(period_date) AS last_month
    FROM newest_versions GROUP BY org_code
), grid AS (
    SELECT *, list_contains(months, period_date) AS reports,
           list_contains(months, (period_date - INTERVAL 1 MONTH)::DATE) AS reported
    FROM providers,
         (SELECT unnest(generate_series(min(first_month), max(last_month), INTERVAL 1 MONTH))::DATE AS period_date
          FROM providers)
)
SELECT period_date, count(*) FILTER (reports) AS reporting, count(*) FILTER (period_date = first_month) AS started,
       count(*) FILTER (reports AND NOT reported AND period_date > first_month) AS resumed,
       count(*) FILTER (reported AND NOT reports AND period_date < last_month) AS paused,
       count(*) FILTER (reported AND period_date > last_month) AS stopped
FROM grid
GROUP BY ALL
