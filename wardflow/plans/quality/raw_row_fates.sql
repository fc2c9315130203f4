-- What becomes of each feed's raw rows.
SELECT feed_id,
       CASE WHEN org_code IS NULL THEN 'no_org_code' WHEN upper(trim(org_code, ' ')) = 'TOTAL' THEN 'total_row'
            WHEN period IS NOT NULL AND period_date IS NULL THEN 'bad_period'
            WHEN org_code NOT IN (SELECT org_code FROM admissions_fact) THEN 'inactive'
            WHEN period_date IS NULL THEN 'undated' ELSE 'charted' END AS fate,
       count(*) AS row_count,
       coalesce(sum(list_sum([*COLUMNS('^ae_attendances_')])), 0)::BIGINT AS attendances
FROM filled_returns
GROUP BY ALL
