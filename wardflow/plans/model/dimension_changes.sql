-- The dimension of all rows against that of the rows landed before 2026.
WITH prod AS (
    SELECT org_code, org_name AS prod_org_name,
           coalesce(if(period_date = max(period_date) OVER (), parent_org, NULL), 'No current assignment')
               AS prod_parent_org
    FROM cleaned_returns
    WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY org_code ORDER BY period_date DESC NULLS LAST, landed_at DESC, row_id DESC) = 1
)
SELECT dev.org_code,
       if(prod.org_code IS NULL, 'added', concat_ws('_and_',
          if(prod_org_name IS DISTINCT FROM current_org_name, 'renamed', NULL),
          if(prod_parent_org != current_parent_org, 'reassigned', NULL))) AS change,
       prod_org_name, current_org_name AS dev_org_name, prod_parent_org, current_parent_org AS dev_parent_org
FROM provider_dimension AS dev LEFT JOIN prod ON dev.org_code = prod.org_code
WHERE change != ''
