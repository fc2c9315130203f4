-- The cut of each provider's series with the least squared deviation, where the two levels differ by half.
SELECT org_code, period_date AS shift_month, mean_before, mean_after
FROM (
    SELECT org_code, period_date, avg(attendances) OVER earlier AS mean_before,
           avg(attendances) OVER later AS mean_after,
           count(*) OVER earlier * var_pop(attendances) OVER earlier
           + count(*) OVER later * var_pop(attendances) OVER later AS deviation
    FROM provider_months
    WHERE attendances > 0
    WINDOW earlier AS (PARTITION BY org_code ORDER BY period_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY org_code ORDER BY period_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 12 AND count(*) OVER later >= 12
)
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY deviation, period_date) = 1
    AND greatest(mean_before, mean_after) > 1.5 * least(mean_before, mean_after)
