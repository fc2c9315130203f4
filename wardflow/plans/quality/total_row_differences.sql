-- Where a release's total row differs from the sum of its providers.
WITH once AS (SELECT DISTINCT *, upper(trim(org_code, ' ')) = 'TOTAL' AS is_total FROM filled_returns),
cells AS (
    FROM (SELECT *, row_id = max(row_id) FILTER (is_total) OVER (PARTITION BY release_id) AS is_last_total FROM once)
    UNPIVOT (value FOR measure IN (COLUMNS('attendances|admissions|waited')))
)
SELECT release_id, measure, max(value) FILTER (is_last_total) AS reported,
       coalesce(sum(value) FILTER (NOT is_total), 0)::BIGINT AS computed, reported - computed AS difference
FROM cells
GROUP BY release_id, measure
HAVING reported != computed
