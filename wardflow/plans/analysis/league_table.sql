-- Providers ranked by four-hour performance in each fiscal year.
WITH years AS (
    SELECT org_code, fiscal_year, last(parent_org ORDER BY period_date) AS parent_org,
           sum(attendances)::BIGINT AS attendances,
           100 * sum(attendances - over_4hrs) / sum(attendances) AS pct_within_4hrs
    FROM provider_months GROUP BY ALL HAVING sum(attendances) > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY fiscal_year ORDER BY pct_within_4hrs DESC) AS overall_rank,
           rank() OVER (PARTITION BY fiscal_year, parent_org ORDER BY pct_within_4hrs DESC) AS region_rank
    FROM years
)
SELECT later.*, earlier.overall_rank - later.overall_rank AS places_gained
FROM ranked AS later
LEFT JOIN ranked AS earlier ON earlier.org_code = later.org_code AND earlier.fiscal_year = later.fiscal_year - 1
