-- Per feed and month, the release that landed last and what it replaces.
WITH marked AS (
    SELECT *, first_value(release_id) OVER (
        PARTITION BY feed_id, period_date ORDER BY landed_at DESC, release_id DESC) AS winner
    FROM (SELECT DISTINCT * FROM cleaned_returns WHERE period_date IS NOT NULL)
)
SELECT feed_id, period_date, winner AS release_id, count(DISTINCT marked.release_id) AS releases,
       count(*) FILTER (marked.release_id = winner) AS rows_kept,
       count(*) FILTER (marked.release_id != winner) AS rows_replaced,
       count(DISTINCT org_code) - count(DISTINCT org_code) FILTER (marked.release_id = winner) AS providers_withdrawn,
       (sum(admissions) FILTER (marked.release_id = winner))::BIGINT AS admissions
FROM marked
GROUP BY ALL
