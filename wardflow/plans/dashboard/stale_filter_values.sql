-- The saved filter values that no active provider has, and the choice that each probably means.
WITH providers AS (
    SELECT DISTINCT org_code, org, current_parent_org FROM labelled_admissions
)
SELECT state_id, 'Region' AS filter_name, value,
       (SELECT current_parent_org FROM providers
        WHERE translate(trim(current_parent_org, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        GROUP BY current_parent_org ORDER BY count(*) DESC, current_parent_org DESC LIMIT 1) AS replacement
FROM (SELECT state_id, unnest(list_distinct(regions)) AS value FROM dashboard_states)
WHERE value NOT IN (SELECT current_parent_org FROM providers)
UNION ALL
SELECT state_id, 'Trust', value,
       (SELECT max(org) FROM providers
        WHERE contains(value, '[') AND string_split(org, '[')[-1] = string_split(value, '[')[-1])
FROM (SELECT state_id, unnest(list_distinct(trusts)) AS value FROM dashboard_states)
WHERE value NOT IN (SELECT org FROM providers)
