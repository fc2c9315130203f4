-- Each feed's rows per week of landing.
SELECT feed_id, date_trunc('week', landed)::DATE AS week_start, count(*) AS rows_landed,
       count(period_date) FILTER (NOT is_total) AS dated_rows,
       count(*) FILTER (NOT is_total AND landed >= period_date + INTERVAL 2 MONTH) AS late_rows,
       rows_landed - dated_rows - count(*) FILTER (is_total) AS unusable_rows
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(landed_at)) AS landed, upper(trim(org_code, ' ')) = 'TOTAL' AS is_total
      FROM filled_returns)
GROUP BY feed_id, week_start
