-- Each region's share of long stays a year ago, now, and now at the old mix of department types.
WITH types AS (SELECT * FROM performance_cube WHERE level = 1 AND attendances > 0),
pairs AS (
    SELECT later.period_date, later.parent_org,
           earlier.over_4hrs / earlier.attendances AS rate_before, later.over_4hrs / later.attendances AS rate_now,
           earlier.attendances / sum(earlier.attendances) OVER region AS weight_before,
           later.attendances / sum(later.attendances) OVER region AS weight_now
    FROM types AS later JOIN types AS earlier
        ON earlier.parent_org IS NOT DISTINCT FROM later.parent_org AND earlier.type = later.type
        AND earlier.period_date = later.period_date - INTERVAL 12 MONTH
    WINDOW region AS (PARTITION BY later.period_date, later.parent_org)
)
SELECT period_date, parent_org, count(*)::INTEGER AS types, 100 * sum(weight_before * rate_before) AS pct_before,
       100 * sum(weight_before * rate_now) AS pct_at_old_mix, 100 * sum(weight_now * rate_now) AS pct_now
FROM pairs
GROUP BY ALL
