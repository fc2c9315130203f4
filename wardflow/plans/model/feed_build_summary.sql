-- What staging, testing and building each feed on its own gives.
WITH staged AS (
    SELECT *, sum(attendances) OVER (PARTITION BY feed_id, org_code) > 0 AS active,
           max(period_date) OVER (PARTITION BY feed_id) AS latest,
           count(*) OVER (PARTITION BY feed_id, org_code, period) AS copies,
           row_number() OVER (PARTITION BY feed_id, org_code
                              ORDER BY period_date DESC NULLS LAST, landed_at DESC, row_id DESC) = 1 AS is_last
    FROM cleaned_returns
), counted AS (
    SELECT feed_id, raw_rows, count(row_id) AS staged_rows,
           coalesce(2 * max((row_id IS NOT NULL AND period IS NULL)::INTEGER)
                    + max((copies > 1)::INTEGER), 0) AS failed,
           count(*) FILTER (is_last) AS providers,
           count(*) FILTER (active) AS returns,
           count(*) FILTER (is_last AND period_date = latest AND parent_org IS NOT NULL) AS assigned
    FROM (SELECT feed_id, count(*) AS raw_rows FROM ae_returns GROUP BY ALL) LEFT JOIN staged USING (feed_id)
    GROUP BY ALL
)
SELECT feed_id, raw_rows, staged_rows, failed AS failed_tests, if(failed = 0, 'published', 'blocked') AS status,
       if(failed = 0, providers, NULL) AS dim_rows,
       if(failed = 0, returns, NULL) AS admissions_rows,
       if(failed = 0, 6 * returns, NULL) AS attendances_rows,
       if(failed = 0, providers - assigned, NULL) AS unassigned_orgs
FROM counted
