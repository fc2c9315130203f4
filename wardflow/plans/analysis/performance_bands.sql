-- Each month's percentiles of four-hour performance.
SELECT period_date, count(*) AS providers, quantile_cont(within, 0.1) AS p10, quantile_cont(within, 0.25) AS p25,
       quantile_cont(within, 0.5) AS p50, quantile_cont(within, 0.75) AS p75, quantile_cont(within, 0.9) AS p90
FROM (SELECT *, 100 * (attendances - over_4hrs) / attendances AS within FROM provider_months WHERE attendances > 0)
GROUP BY ALL
