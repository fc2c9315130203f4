-- How far the newest version of each return is from its first, summed per feed and measure.
WITH cells AS (
    SELECT * FROM (SELECT * FROM staged_returns WHERE period_date IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(ae_|attendances_|patients_|emergency_|other_)')))
), ends AS (
    SELECT measure, last(feed_id ORDER BY landed_at, row_id) AS feed_id,
           first(value ORDER BY landed_at, row_id) AS original, last(value ORDER BY landed_at, row_id) AS revised
    FROM cells
    GROUP BY org_code, period_date, measure
)
SELECT feed_id, measure, count(*) AS revised_returns, sum(change)::BIGINT AS net_change,
       sum(abs(change))::BIGINT AS absolute_change, max(abs(change)) AS largest_change
FROM (SELECT *, coalesce(revised, 0) - coalesce(original, 0) AS change FROM ends)
WHERE original IS DISTINCT FROM revised
GROUP BY ALL
