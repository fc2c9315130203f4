-- Each provider's last name, and its region if it reported in the latest month.
SELECT org_code,
       CASE WHEN period_date = max(period_date) OVER () AND parent_org IS NOT NULL THEN parent_org
            ELSE 'No current assignment' END AS current_parent_org,
       org_name AS current_org_name
FROM cleaned_returns
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY period_date DESC NULLS LAST, landed_at DESC, row_id DESC) = 1
