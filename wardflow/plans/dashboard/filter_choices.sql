-- The choices of the Region and the Trust filter.
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY value) AS position
FROM (SELECT 'Region' AS filter_name, current_parent_org AS value FROM labelled_admissions
      UNION
      SELECT 'Trust', org FROM labelled_admissions)
