-- Each feed's last month against the latest month of all feeds.
WITH last_months AS (
    SELECT feed_id, period_date AS last_period,
           date_diff('month', period_date, max(period_date) OVER ())::INTEGER AS months_behind,
           count(DISTINCT org_code) AS providers,
           lag(count(DISTINCT org_code)) OVER (PARTITION BY feed_id ORDER BY period_date) AS providers_before
    FROM cleaned_returns
    WHERE period_date IS NOT NULL
    GROUP BY feed_id, period_date
    QUALIFY period_date = max(period_date) OVER (PARTITION BY feed_id)
)
SELECT feed_id, folder, last_period, months_behind, providers, providers_before,
       CASE WHEN last_period IS NULL THEN 'no_returns' WHEN months_behind >= 3 THEN 'stale'
            WHEN months_behind > 0 THEN 'late' WHEN providers < 0.8 * providers_before THEN 'partial'
            ELSE 'current' END AS status
FROM last_months FULL JOIN feeds USING (feed_id)
