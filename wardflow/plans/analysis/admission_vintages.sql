-- Each month's admissions as known at the end of each month in which rows for it landed.
WITH landed AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(landed_at)))::DATE AS landed_month FROM cleaned_returns
), known AS (
    SELECT period_date, known_month, admissions
    FROM landed JOIN (SELECT DISTINCT period_date, landed_month AS known_month FROM landed) USING (period_date)
    WHERE landed_month <= known_month
    QUALIFY row_number() OVER (PARTITION BY period_date, known_month, org_code ORDER BY landed_at DESC, row_id DESC) = 1
)
SELECT *, admissions - lag(admissions) OVER (PARTITION BY period_date ORDER BY known_month) AS change
FROM (SELECT period_date, known_month, count(*) AS providers, sum(admissions)::BIGINT AS admissions
      FROM known GROUP BY ALL)
