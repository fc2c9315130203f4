-- Each code with the smallest code that a chain of shared names leads to.
WITH RECURSIVE names AS (
    SELECT DISTINCT feed_id, org_code,
           nullif(translate(trim(org_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS name
    FROM cleaned_returns
), links AS (
    SELECT DISTINCT a.org_code AS reached, b.org_code AS further FROM names AS a JOIN names AS b USING (feed_id, name)
), chains (org_code, reached) AS (
    SELECT org_code, org_code FROM names
    UNION
    SELECT org_code, further FROM chains JOIN links USING (reached)
)
SELECT org_code, min(reached) AS lineage_code, count(*) AS lineage_size
FROM chains
GROUP BY ALL
