-- The newest version of each dated return, with its row totals.
SELECT *, count(DISTINCT row_id) OVER (PARTITION BY org_code, period_date) AS versions
FROM flagged_returns
WHERE period_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_code, period_date ORDER BY landed_at DESC, row_id DESC) = 1
