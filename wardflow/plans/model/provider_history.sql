-- Each stretch in which a provider kept its name and region.
WITH starts AS (
    SELECT org_code, org_name, parent_org, period_date AS valid_from
    FROM newest_versions
    WINDOW series AS (PARTITION BY org_code ORDER BY period_date)
    QUALIFY row_number() OVER series = 1 OR org_name IS DISTINCT FROM lag(org_name) OVER series
        OR parent_org IS DISTINCT FROM lag(parent_org) OVER series
), stretches AS (
    SELECT org_code, (row_number() OVER series)::INTEGER AS version, org_name, parent_org, valid_from,
           lead(valid_from) OVER series AS valid_until
    FROM starts
    WINDOW series AS (PARTITION BY org_code ORDER BY valid_from)
)
SELECT s.*, count(*) AS months_reported
FROM stretches AS s JOIN newest_versions AS r
    ON r.org_code = s.org_code AND period_date >= valid_from AND period_date < coalesce(valid_until, 'infinity')
GROUP BY ALL
